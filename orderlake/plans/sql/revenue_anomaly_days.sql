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
), s AS (
  SELECT day, revenue,
         count(*) OVER w AS n,
         avg(revenue) OVER w AS baseline_mean,
         stddev_pop(revenue) OVER w AS baseline_std
  FROM daily
  WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day, revenue, baseline_mean, baseline_std, (revenue - baseline_mean) / baseline_std AS z
FROM s
WHERE n = 28 AND baseline_std > 0 AND abs((revenue - baseline_mean) / baseline_std) > 3
