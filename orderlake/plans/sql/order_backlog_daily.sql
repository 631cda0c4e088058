WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), placed AS (
  SELECT order_date::DATE AS ordered, ship_date::DATE AS shipped, quantity FROM cur
  WHERE ship_date::DATE >= order_date::DATE
), days AS (
  SELECT unnest(generate_series(min(ordered), max(shipped), INTERVAL 1 DAY))::DATE AS day FROM placed
)
SELECT day, count(*) FILTER (ordered = day) AS ordered_lines, count(*) FILTER (shipped = day) AS shipped_lines,
       count(*) FILTER (ordered <= day AND day < shipped) AS open_lines,
       coalesce(sum(quantity) FILTER (ordered <= day AND day < shipped), 0)::BIGINT AS open_units
FROM days JOIN placed ON day BETWEEN ordered AND shipped OR day = ordered
GROUP BY day
UNION ALL
SELECT day, 0, 0, 0, 0 FROM days WHERE NOT EXISTS (SELECT 1 FROM placed WHERE day BETWEEN ordered AND shipped)
