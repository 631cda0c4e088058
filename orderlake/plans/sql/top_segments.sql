WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT segment, coalesce(sum(sales), 0)::DOUBLE AS revenue, count(*)::BIGINT AS lines,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM cur WHERE segment IS NOT NULL
GROUP BY segment
ORDER BY revenue DESC, segment ASC
LIMIT 7
