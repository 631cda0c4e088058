WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), y AS (
  SELECT category, year(order_date)::BIGINT AS year, coalesce(sum(sales), 0)::DOUBLE AS revenue
  FROM cur WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
)
SELECT y.category, y.year, y.revenue, p.revenue AS prev_revenue,
       (y.revenue - p.revenue) / nullif(p.revenue, 0) AS yoy_growth
FROM y LEFT JOIN y p ON p.category = y.category AND p.year = y.year - 1
