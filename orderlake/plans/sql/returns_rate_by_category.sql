WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT DISTINCT order_id FROM order_returns WHERE order_id IS NOT NULL AND returned IS NOT NULL
), l AS (
  SELECT category, sub_category, sales, r.order_id IS NOT NULL AS is_returned
  FROM cur LEFT JOIN r ON cur.order_id = r.order_id
  WHERE category IS NOT NULL AND sub_category IS NOT NULL
)
SELECT category, sub_category, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE is_returned)::BIGINT AS returned_lines,
       (count(*) FILTER (WHERE is_returned))::DOUBLE / count(*) AS return_rate,
       coalesce(sum(sales) FILTER (WHERE is_returned), 0)::DOUBLE AS returned_revenue
FROM l GROUP BY category, sub_category
