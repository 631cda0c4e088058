WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT DISTINCT order_id FROM order_returns WHERE order_id IS NOT NULL AND returned IS NOT NULL
), o AS (
  SELECT order_id, min(order_date) AS order_date, min(customer_id) AS customer_id,
         count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS quantity,
         coalesce(sum(sales), 0)::DOUBLE AS revenue, coalesce(sum(profit), 0)::DOUBLE AS profit
  FROM cur WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.*, r.order_id IS NOT NULL AS returned FROM o LEFT JOIN r ON o.order_id = r.order_id
