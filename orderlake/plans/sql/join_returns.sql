WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT c.row_id, c.order_id, r.returned
FROM cur c LEFT JOIN order_returns r ON c.order_id IS NOT DISTINCT FROM r.order_id
