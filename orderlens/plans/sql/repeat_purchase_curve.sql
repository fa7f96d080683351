WITH visits AS (
    SELECT DISTINCT customer_unique_id, purchase_date
    FROM {{dated_sales}}
    WHERE customer_unique_id IS NOT NULL
), people AS (
    SELECT lead(purchase_date) OVER own AS second_visit,
           coalesce(second_visit, max(purchase_date) OVER ()) - purchase_date AS waited
    FROM visits
    WINDOW own AS (PARTITION BY customer_unique_id ORDER BY purchase_date)
    QUALIFY row_number() OVER own = 1
), comebacks AS (
    SELECT waited AS days_since_first, count(*) AS returned
    FROM people
    WHERE second_visit IS NOT NULL
    GROUP BY ALL
), observed AS (
    SELECT days_since_first,
           (SELECT count(*) FROM people WHERE waited >= days_since_first) AS waiting,
           returned
    FROM comebacks
)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days_since_first) AS returned_share
FROM observed
