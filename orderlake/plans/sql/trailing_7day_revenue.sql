WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), days AS (
  SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM cur WHERE order_date IS NOT NULL
), daily AS (
  SELECT d.day, coalesce(sum(c.sales), 0)::DOUBLE AS revenue
  FROM days d LEFT JOIN cur c ON c.order_date::DATE = d.day
  GROUP BY d.day
)
SELECT day, revenue,
       sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_7d_revenue
FROM daily
ORDER BY day
