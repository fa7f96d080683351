SELECT * FROM {{exported_orders}}
