WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), dated AS (
  SELECT customer_id, order_date::DATE AS day, sales::DECIMAL(18, 2) AS sales FROM cur WHERE order_date IS NOT NULL
), own AS (
  SELECT customer_id, min(day) AS first_day, max(day) AS last_day, coalesce(sum(sales), 0)::DOUBLE AS own_revenue
  FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL
), days AS (
  SELECT day, count(*) AS lines, sum(sales) AS sales FROM dated GROUP BY ALL
), totals AS (
  SELECT first_day, last_day, sum(lines)::BIGINT AS total_orders, coalesce(sum(days.sales), 0)::DOUBLE AS total_revenue
  FROM (SELECT DISTINCT first_day, last_day FROM own) JOIN days ON day BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT customer_id, first_day, last_day, own_revenue, total_orders, total_revenue,
       CASE WHEN total_revenue > 0 THEN own_revenue / total_revenue END AS share
FROM own JOIN totals USING (first_day, last_day)
