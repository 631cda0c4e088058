WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT category, sub_category, coalesce(sum(sales), 0)::DOUBLE AS revenue,
       coalesce(sum(profit), 0)::DOUBLE AS profit,
       coalesce(sum(profit), 0)::DOUBLE / nullif(coalesce(sum(sales), 0)::DOUBLE, 0) AS margin
FROM cur WHERE category IS NOT NULL AND sub_category IS NOT NULL
GROUP BY category, sub_category
