WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT row_id, source_file,
       CASE WHEN order_id IS NULL OR regexp_matches(order_id, '^\s*$') THEN 'missing_order_id'
            WHEN order_date IS NULL THEN 'missing_order_date'
            ELSE 'missing_sales' END AS reason
FROM cur
WHERE order_id IS NULL OR regexp_matches(order_id, '^\s*$') OR order_date IS NULL OR sales IS NULL
