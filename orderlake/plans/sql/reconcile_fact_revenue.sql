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
), ret AS (
  SELECT order_id, count(*) AS n FROM order_returns GROUP BY ALL
), obj AS (
  SELECT title, count(*) AS n FROM cat GROUP BY ALL
), matched AS (
  SELECT date_trunc('month', order_date)::DATE AS month, coalesce(sales, 0)::DECIMAL(18, 2) AS sales,
         coalesce(ret.n, 1) AS r, coalesce(obj.n, 1) AS c
  FROM cur LEFT JOIN ret ON cur.order_id IS NOT DISTINCT FROM ret.order_id
           LEFT JOIN obj ON cur.product_name IS NOT DISTINCT FROM obj.title
)
SELECT month, count(*) AS lines, sum(r * c)::BIGINT AS fact_rows, sum(sales)::DOUBLE AS line_revenue,
       sum(sales * (r - 1))::DOUBLE AS returns_excess, sum(sales * r * (c - 1))::DOUBLE AS catalog_excess,
       sum(sales * r * c)::DOUBLE AS fact_revenue
FROM matched GROUP BY month
