WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT customer_name, count(order_id)::BIGINT AS orders
FROM cur WHERE customer_name IS NOT NULL
GROUP BY customer_name
ORDER BY orders DESC, customer_name ASC
LIMIT 7
