WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), ended AS (
  SELECT segment, ship_date IS NULL AS open,
         floor(date_diff('microsecond', order_date, coalesce(ship_date, loaded_at)) / 86400000000)::BIGINT AS days
  FROM cur WHERE order_date IS NOT NULL AND segment IS NOT NULL
), by_day AS (
  SELECT segment, days, count(*) AS lines, count(*) FILTER (open) AS open_lines FROM ended WHERE days >= 0 GROUP BY ALL
), waiting AS (
  SELECT *, sum(lines) OVER (PARTITION BY segment ORDER BY days DESC) AS at_risk FROM by_day
), estimate AS (
  SELECT *, round(product(1 - (lines - open_lines) / at_risk) OVER (PARTITION BY segment ORDER BY days), 9) AS s FROM waiting
)
SELECT segment, sum(lines)::BIGINT AS lines, sum(open_lines)::BIGINT AS open_lines,
       min(days) FILTER (s <= 0.5) AS median_days, min(days) FILTER (s <= 0.1) AS p90_days
FROM estimate GROUP BY segment
