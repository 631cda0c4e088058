WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT order_date::DATE AS date,
       sum(sales)::DOUBLE / nullif(count(sales), 0) AS value
FROM cur
WHERE order_date IS NOT NULL
GROUP BY 1
ORDER BY 1
