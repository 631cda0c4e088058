WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), l AS (
  SELECT date_trunc('month', order_date)::DATE AS month, category, segment, customer_name, sales FROM cur
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END,
                                 CASE WHEN grouping(category) = 0 THEN 'category' END,
                                 CASE WHEN grouping(segment) = 0 THEN 'segment' END), ''), 'total') AS level,
       month, category, segment, count(*) AS total_orders, coalesce(sum(sales), 0)::DOUBLE AS total_revenue,
       sum(sales) / nullif(count(sales), 0) AS avg_order_value, count(DISTINCT customer_name) AS unique_customers
FROM l GROUP BY CUBE (month, category, segment)
