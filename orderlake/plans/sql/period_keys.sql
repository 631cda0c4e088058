WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT row_id, date_trunc('month', order_date)::DATE AS month, order_date::DATE AS day, year(order_date)::BIGINT AS year FROM cur
