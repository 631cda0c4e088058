WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT product_id, coalesce(sum(sales), 0)::DOUBLE AS revenue, count(*)::BIGINT AS lines,
       sum(quantity)::BIGINT AS units
FROM cur WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY revenue DESC, product_id ASC
LIMIT 10
