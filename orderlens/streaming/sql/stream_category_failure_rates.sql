-- Each order's winning update takes the place of its stored rows.
WITH orders_dataset AS {{winning_updates}}
SELECT * EXCLUDE (position) FROM {{category_failure_rates}}
