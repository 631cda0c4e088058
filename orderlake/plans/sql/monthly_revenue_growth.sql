WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales), 0)::DOUBLE AS revenue
  FROM cur WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT m.month, m.revenue,
       sum(m.revenue) OVER (ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
       p.revenue AS prev_revenue,
       (m.revenue - p.revenue) / nullif(p.revenue, 0) AS mom_growth
FROM m LEFT JOIN m p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
ORDER BY m.month
