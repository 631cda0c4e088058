WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), o AS (
  SELECT customer_id, row_id, order_date, customer_name, segment, city, state, country,
         lag(struct_pack(customer_name, segment, city, state, country))
           OVER (PARTITION BY customer_id ORDER BY order_date, row_id) AS prev
  FROM cur WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev IS DISTINCT FROM struct_pack(customer_name, segment, city, state, country)
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY order_date, row_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM o
), v AS (
  SELECT customer_id, version::BIGINT AS version,
         arg_min(customer_name, (order_date, row_id)) AS customer_name,
         arg_min(segment, (order_date, row_id)) AS segment,
         arg_min(city, (order_date, row_id)) AS city,
         arg_min(state, (order_date, row_id)) AS state,
         arg_min(country, (order_date, row_id)) AS country,
         min(order_date) AS valid_from, count(*)::BIGINT AS lines
  FROM s GROUP BY customer_id, version
)
SELECT customer_id, version, customer_name, segment, city, state, country, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, lines,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM v
