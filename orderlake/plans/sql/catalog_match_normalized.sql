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
), latest_pages AS (
  SELECT payload_id FROM pay WHERE status_ok AND parse_ok
  QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, payload_id DESC) = 1
), cat AS (
  SELECT json_extract_string(e, '$.title') AS title
  FROM (SELECT unnest(json_extract(b, '$[*]')) AS e FROM pay
        WHERE payload_id IN (SELECT payload_id FROM latest_pages))
), normed AS (
  SELECT title, lower(regexp_replace(regexp_replace(nfc_normalize(title), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
  FROM cat WHERE title IS NOT NULL
), names AS (
  SELECT product_name, count(*)::BIGINT AS lines,
         lower(regexp_replace(regexp_replace(nfc_normalize(product_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
  FROM cur WHERE product_name IS NOT NULL GROUP BY product_name
)
SELECT n.product_name, n.lines,
       (SELECT count(*) FROM normed k WHERE k.title = n.product_name)::BIGINT AS exact_matches,
       (SELECT count(*) FROM normed k WHERE k.norm = n.norm)::BIGINT AS normalized_matches
FROM names n
