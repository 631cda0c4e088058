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
)
SELECT 'rows' AS "check", (SELECT count(*) FROM order_lines)::BIGINT AS value
UNION ALL SELECT 'current_rows', (SELECT count(DISTINCT row_id) FROM order_lines)
UNION ALL SELECT 'exact_copies', (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT row_id, loaded_at FROM order_lines))
UNION ALL SELECT 'redelivered_ids', (SELECT count(*) FROM (SELECT row_id FROM order_lines GROUP BY row_id HAVING count(DISTINCT loaded_at) > 1))
UNION ALL SELECT 'null_order_id', (SELECT count(*) FROM cur WHERE order_id IS NULL)
UNION ALL SELECT 'null_order_date', (SELECT count(*) FROM cur WHERE order_date IS NULL)
UNION ALL SELECT 'null_ship_date', (SELECT count(*) FROM cur WHERE ship_date IS NULL)
UNION ALL SELECT 'null_sales', (SELECT count(*) FROM cur WHERE sales IS NULL)
UNION ALL SELECT 'null_customer_name', (SELECT count(*) FROM cur WHERE customer_name IS NULL)
UNION ALL SELECT 'null_state', (SELECT count(*) FROM cur WHERE state IS NULL)
UNION ALL SELECT 'null_product_name', (SELECT count(*) FROM cur WHERE product_name IS NULL)
UNION ALL SELECT 'negative_lead_time', (SELECT count(*) FROM cur WHERE ship_date < order_date)
UNION ALL SELECT 'nonpositive_sales', (SELECT count(*) FROM cur WHERE sales <= 0)
UNION ALL SELECT 'returns_rows', (SELECT count(*) FROM order_returns)
UNION ALL SELECT 'orphan_returns', (SELECT count(*) FROM order_returns r WHERE r.order_id IS NOT NULL
                                    AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = r.order_id))
UNION ALL SELECT 'rejected_payloads', (SELECT count(*) FROM pay WHERE NOT (status_ok AND parse_ok))
