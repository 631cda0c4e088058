WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT row_id, order_date, ship_date,
       floor(date_diff('microsecond', order_date, ship_date) / 86400000000)::BIGINT AS lead_time_days
FROM cur
