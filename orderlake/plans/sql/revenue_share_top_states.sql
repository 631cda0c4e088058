WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), top AS (
  SELECT state, coalesce(sum(sales), 0)::DOUBLE AS revenue
  FROM cur WHERE state IS NOT NULL
  GROUP BY state
  ORDER BY revenue DESC, state ASC
  LIMIT 5
)
SELECT state, revenue, revenue / nullif(sum(revenue) OVER (), 0) AS share
FROM top
ORDER BY revenue DESC, state
