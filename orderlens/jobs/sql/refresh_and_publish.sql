-- The exported tables take the place of the stored ones.
WITH orders_dataset AS {{exported_orders}},
     order_payments_dataset AS {{exported_payments}},
     customers_dataset AS {{exported_customers}},
     order_items_dataset AS {{exported_items}},
     products_dataset AS {{exported_products}},
     product_category_name_translation AS {{exported_translation}}
SELECT * FROM {{publish_kpis}}
