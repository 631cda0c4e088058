WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), g AS (
  SELECT state, customer_id, coalesce(sum(sales), 0)::DOUBLE AS revenue
  FROM cur WHERE state IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY state, customer_id
)
SELECT * FROM (
  SELECT state, customer_id, revenue, rank() OVER (PARTITION BY state ORDER BY revenue DESC)::BIGINT AS rank FROM g
) WHERE rank <= 3
