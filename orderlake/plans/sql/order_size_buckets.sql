WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT row_id, sales, CASE WHEN sales > 800 THEN 'High' WHEN sales > 200 THEN 'Mid' WHEN sales > 0 THEN 'Small' END AS bucket FROM cur
