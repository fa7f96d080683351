SELECT report, series, category, position, value, reference_value
FROM (
    SELECT 'Sales_by_region' AS report, * FROM {{report_sales_by_state}}
    UNION ALL
    SELECT 'Avg_Customer_Lifetime_Value_by_State', * FROM {{report_customer_value}}
    UNION ALL
    SELECT 'Avg_Customer_Value_and_Customer_Count_by_State_Scaled', * FROM {{report_scaled_metrics}}
    UNION ALL
    SELECT 'Above_Avg_Failure_Rate_Categories', * FROM {{report_failure_threshold}}
)
