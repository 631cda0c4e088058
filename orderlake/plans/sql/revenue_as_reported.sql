WITH dates AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS as_of
  FROM order_lines
), known AS (
  SELECT as_of, order_date, sales FROM dates JOIN order_lines ON loaded_at < as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, row_id ORDER BY loaded_at DESC) = 1
)
SELECT as_of, date_trunc('month', order_date)::DATE AS month, count(*) AS lines, coalesce(sum(sales), 0)::DOUBLE AS revenue
FROM known WHERE order_date IS NOT NULL GROUP BY ALL
