WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT b.bucket, coalesce(c.orders, 0)::BIGINT AS orders
FROM (VALUES ('Small', 0), ('Mid', 1), ('High', 2)) AS b(bucket, ord)
LEFT JOIN (
  SELECT CASE WHEN sales > 800 THEN 'High' WHEN sales > 200 THEN 'Mid' ELSE 'Small' END AS bucket,
         count(order_id) AS orders
  FROM cur WHERE sales > 0 GROUP BY 1
) c USING (bucket)
ORDER BY b.ord
