WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), p AS (
  SELECT product_id, round(coalesce(sum(sales), 0), 2)::DECIMAL(24, 2) AS revenue,
         coalesce(sum(quantity), 0)::BIGINT AS units
  FROM cur WHERE product_id IS NOT NULL GROUP BY product_id
), r AS (
  SELECT *, row_number() OVER w AS rank, sum(revenue) OVER w AS through, sum(revenue) OVER () AS total
  FROM p WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, revenue::DOUBLE AS revenue, units, rank,
       CASE WHEN total > 0 THEN through::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN total > 0 AND (through - revenue) * 100 < 80 * total THEN 'A'
            WHEN total > 0 AND (through - revenue) * 100 < 95 * total THEN 'B' ELSE 'C' END AS class
FROM r
