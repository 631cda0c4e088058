WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), g AS (
  SELECT CASE grouping(category, sub_category) WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category' ELSE 'total' END AS level,
         category, sub_category,
         coalesce(sum(sales), 0)::DOUBLE AS revenue, count(*)::BIGINT AS lines
  FROM cur
  GROUP BY ROLLUP (category, sub_category)
)
SELECT level, category, sub_category, revenue, lines,
       revenue / nullif(max(CASE WHEN level = 'total' THEN revenue END) OVER (), 0) AS share
FROM g
