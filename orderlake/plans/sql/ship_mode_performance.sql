WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), l AS (
  SELECT ship_mode, order_priority, shipping_cost,
         floor(date_diff('microsecond', order_date, ship_date) / 86400000000)::BIGINT AS lt
  FROM cur WHERE ship_mode IS NOT NULL AND order_priority IS NOT NULL
)
SELECT ship_mode, order_priority, count(*)::BIGINT AS lines, avg(lt) AS avg_lead_time,
       max(lt) AS max_lead_time, count(*) FILTER (WHERE lt < 0)::BIGINT AS negative_lead_lines,
       avg(shipping_cost) AS avg_shipping_cost
FROM l GROUP BY ship_mode, order_priority
