SELECT *
FROM {{unranked_product_rates}}
WHERE product_id IN ('eb960b2bbc54ea8460c058a857d97099', '44c1046c91f56fef3660b1de603c11bb')
