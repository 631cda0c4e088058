WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT customer_id, max(order_date) AS last_order_date,
       date_diff('day', max(order_date)::DATE, DATE '2025-01-01')::BIGINT AS recency_days,
       count(DISTINCT order_id)::BIGINT AS frequency,
       coalesce(sum(sales), 0)::DOUBLE AS monetary
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
