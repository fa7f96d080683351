SELECT file_path,
       source,
       cell['order_id'] AS order_id,
       try_cast(regexp_extract(cell['payment_sequential'], '^-?[0-9]{1,18}$') AS BIGINT)
           AS payment_sequential,
       cell['payment_type'] AS payment_type,
       try_cast(regexp_extract(cell['payment_installments'], '^-?[0-9]{1,18}$') AS BIGINT)
           AS payment_installments,
       try_cast(
           regexp_extract(cell['payment_value'], '^-?[0-9]{1,16}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)
       ) AS payment_value
FROM {{archived_rows}}
