WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT DISTINCT order_id FROM order_returns WHERE order_id IS NOT NULL AND returned IS NOT NULL
), l AS (
  SELECT cur.segment,
         floor(date_diff('microsecond', order_date, ship_date) / 86400000000)::BIGINT AS lt,
         r.order_id IS NOT NULL AS is_returned
  FROM cur LEFT JOIN r ON cur.order_id = r.order_id
  WHERE cur.segment IS NOT NULL
)
SELECT segment, count(*)::BIGINT AS lines, avg(lt) AS avg_lead_time, min(lt) AS min_lead_time,
       max(lt) AS max_lead_time, count(*) FILTER (WHERE is_returned)::BIGINT AS returned_lines,
       (count(*) FILTER (WHERE is_returned))::DOUBLE / count(*) AS returned_share
FROM l GROUP BY segment
