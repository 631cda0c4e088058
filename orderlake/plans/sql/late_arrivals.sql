WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT row_id, order_id, order_date, loaded_at,
       floor(date_diff('microsecond', order_date, loaded_at) / 86400000000)::BIGINT AS days_late
FROM cur
WHERE order_date IS NOT NULL AND date_diff('microsecond', order_date, loaded_at) > 30 * 86400000000
