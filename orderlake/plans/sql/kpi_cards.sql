WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), k AS (
  SELECT count(*)::BIGINT AS total_orders,
         coalesce(sum(sales), 0)::DOUBLE AS total_revenue,
         sum(sales)::DOUBLE / nullif(count(sales), 0) AS avg_order_value,
         count(DISTINCT customer_name)::BIGINT AS unique_customers
  FROM cur
)
SELECT 'Orders' AS card, total_orders::VARCHAR AS value FROM k
UNION ALL SELECT 'Revenue', '$' || format('{:,}', round_even(total_revenue, 0)::BIGINT) FROM k
UNION ALL SELECT 'Avg Order', '$' || format('{:,}', round_even(avg_order_value, 0)::BIGINT) FROM k
UNION ALL SELECT 'Customers', unique_customers::VARCHAR FROM k
