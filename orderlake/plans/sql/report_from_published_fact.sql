WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), pay AS (
  SELECT payload_id, source_url, fetched_at, http_status, trim(body) AS b,
         coalesce(http_status = 200, false) AS status_ok,
         CASE WHEN trim(body) LIKE '[%]' AND json_valid(trim(body))
              THEN json_type(trim(body)) = 'ARRAY'
                   AND len(list_filter(json_type(trim(body), '$[*]'), lambda t: t <> 'OBJECT')) = 0
              ELSE false END AS parse_ok
  FROM catalog_payloads
), elems AS (
  SELECT payload_id, source_url, fetched_at, unnest(json_extract(b, '$[*]')) AS e
  FROM pay WHERE status_ok AND parse_ok
), items AS (
  SELECT payload_id, source_url, fetched_at,
         json_extract(e, '$.id')::BIGINT AS id,
         json_extract_string(e, '$.title') AS title,
         json_extract(e, '$.price')::DOUBLE AS price,
         json_extract_string(e, '$.description') AS description,
         json_extract_string(e, '$.category') AS category,
         json_extract_string(e, '$.image') AS image,
         CASE WHEN json_type(e, '$.rating') = 'OBJECT' THEN json_extract(e, '$.rating.rate')::DOUBLE END AS rating_rate,
         CASE WHEN json_type(e, '$.rating') = 'OBJECT' THEN json_extract(e, '$.rating.count')::BIGINT END AS rating_count
  FROM elems
), latest_pages AS (
  SELECT payload_id FROM pay WHERE status_ok AND parse_ok
  QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, payload_id DESC) = 1
), cat AS (
  SELECT * FROM items WHERE payload_id IN (SELECT payload_id FROM latest_pages)
), fact AS (
SELECT c.*,
       floor(date_diff('microsecond', c.order_date, c.ship_date) / 86400000000)::BIGINT AS lead_time_days,
       r.returned, k.id, k.title, k.price, k.description, k.category AS category_api, k.image,
       k.rating_rate, k.rating_count
FROM cur c
LEFT JOIN order_returns r ON c.order_id IS NOT DISTINCT FROM r.order_id
LEFT JOIN cat k ON c.product_name IS NOT DISTINCT FROM k.title
), f AS (
  SELECT * FROM fact
  WHERE order_date BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-06-30'
    AND category IN ('Furnishings', 'Electronics') AND segment IN ('Consumer', 'Corporate')
), states AS (
  SELECT state, coalesce(sum(sales), 0)::DOUBLE AS revenue FROM f WHERE state IS NOT NULL GROUP BY state
), top7 AS (
  SELECT * FROM states ORDER BY revenue DESC, state ASC LIMIT 7
), top5 AS (
  SELECT * FROM states ORDER BY revenue DESC, state ASC LIMIT 5
), buckets AS (
  SELECT CASE WHEN sales > 800 THEN 'High' WHEN sales > 200 THEN 'Mid' ELSE 'Small' END AS bucket,
         count(order_id) AS orders
  FROM f WHERE sales > 0 GROUP BY 1
), customers AS (
  SELECT customer_name, count(order_id) AS orders FROM f WHERE customer_name IS NOT NULL
  GROUP BY 1 ORDER BY orders DESC, customer_name ASC LIMIT 7
)
SELECT 'kpi' AS panel, 'total_orders' AS label, 'total_orders' AS metric, count(*)::DOUBLE AS value FROM f
UNION ALL SELECT 'kpi', 'total_revenue', 'total_revenue', coalesce(sum(sales), 0)::DOUBLE FROM f
UNION ALL SELECT 'kpi', 'avg_order_value', 'avg_order_value', sum(sales)::DOUBLE / nullif(count(sales), 0) FROM f
UNION ALL SELECT 'kpi', 'unique_customers', 'unique_customers', count(DISTINCT customer_name)::DOUBLE FROM f
UNION ALL SELECT 'trend', strftime(order_date, '%Y-%m-%d'), 'revenue', coalesce(sum(sales), 0)::DOUBLE FROM f GROUP BY 2
UNION ALL SELECT 'trend', strftime(order_date, '%Y-%m-%d'), 'avg_order_value', sum(sales)::DOUBLE / nullif(count(sales), 0) FROM f GROUP BY 2
UNION ALL SELECT 'trend', strftime(order_date, '%Y-%m-%d'), 'orders', count(order_id)::DOUBLE FROM f GROUP BY 2
UNION ALL SELECT 'top_states', state, 'revenue', revenue FROM top7
UNION ALL SELECT 'state_share', state, 'share', revenue / nullif(sum(revenue) OVER (), 0) FROM top5
UNION ALL SELECT 'order_size', l.bucket, 'orders', coalesce(b.orders, 0)::DOUBLE
          FROM (VALUES ('Small'), ('Mid'), ('High')) AS l(bucket) LEFT JOIN buckets b USING (bucket)
UNION ALL SELECT 'top_customers', customer_name, 'orders', orders::DOUBLE FROM customers
