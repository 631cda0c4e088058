WITH pay AS (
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
), o AS (
  SELECT id, fetched_at, payload_id, title, price, rating_rate, rating_count,
         lag(struct_pack(title, price, rating_rate, rating_count)) OVER w AS prev
  FROM items WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY fetched_at, payload_id)
), s AS (
  SELECT *, CASE WHEN prev IS NULL OR prev IS DISTINCT FROM struct_pack(title, price, rating_rate, rating_count) THEN 1 ELSE 0 END AS start
  FROM o
), v AS (
  SELECT id, fetched_at AS valid_from, title, price, rating_rate, rating_count,
         lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, payload_id) AS valid_to
  FROM s WHERE start = 1
)
SELECT id, valid_from, title, price, rating_rate, rating_count, valid_to, valid_to IS NULL AS is_current FROM v
