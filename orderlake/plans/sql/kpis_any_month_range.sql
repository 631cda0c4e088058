WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), dated AS (
  SELECT date_trunc('month', order_date)::DATE AS month, category, sales, customer_name FROM cur WHERE order_date IS NOT NULL
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS m FROM dated
), ranges AS (
  SELECT a.m AS first_month, b.m AS last_month FROM months a JOIN months b ON a.m <= b.m
)
SELECT CASE WHEN grouping(category) = 1 THEN 'all' ELSE 'category' END AS level, first_month, last_month, category,
       count(*) AS total_orders, coalesce(sum(sales::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue,
       sum(sales::DECIMAL(18, 2))::DOUBLE / nullif(count(sales), 0) AS avg_order_value,
       count(DISTINCT customer_name) AS unique_customers
FROM ranges JOIN dated ON month BETWEEN first_month AND last_month
GROUP BY GROUPING SETS ((first_month, last_month), (first_month, last_month, category))
