SELECT * FROM orders_dataset
