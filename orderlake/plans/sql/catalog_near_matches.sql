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
), sold AS (
  SELECT DISTINCT product_name AS t,
         list_filter(list_distinct(string_split_regex(lower(nfc_normalize(product_name)), '\s+')), lambda w: w <> '') AS w
  FROM cur WHERE product_name IS NOT NULL
), titles AS (
  SELECT DISTINCT title AS t,
         list_filter(list_distinct(string_split_regex(lower(nfc_normalize(title)), '\s+')), lambda w: w <> '') AS w
  FROM cat WHERE title IS NOT NULL
), pairs AS (
  SELECT sold.t AS product_name, titles.t AS title, len(list_intersect(sold.w, titles.w)) AS both_have,
         len(sold.w) + len(titles.w) AS words
  FROM sold, titles
)
SELECT product_name, title, both_have / (words - both_have) AS similarity
FROM pairs WHERE both_have > 0 AND 10 * both_have >= 6 * (words - both_have)
