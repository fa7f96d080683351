SELECT product_id, failed_rate_pct, round(failed_rate_pct::DECIMAL(38, 10), 2) || '%' AS label
FROM {{unranked_product_rates}}
