SELECT * FROM {{product_pairs}} WHERE pair_orders >= 3
