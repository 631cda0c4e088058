WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT DISTINCT customer_id, order_date::DATE AS day
  FROM cur WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), g AS (
  SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d
)
SELECT customer_id, count(*)::BIGINT AS order_days,
       (max(day) - min(day))::DOUBLE / (count(*) - 1) AS mean_gap_days,
       max(gap)::BIGINT AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
