WITH f AS (SELECT row_id, min(loaded_at) AS first_loaded FROM order_lines GROUP BY row_id)
SELECT source_file, max(loaded_at) AS loaded_at, count(*)::BIGINT AS rows,
       count(DISTINCT row_id)::BIGINT AS distinct_row_ids,
       (count(*) - count(DISTINCT row_id))::BIGINT AS copies,
       count(DISTINCT CASE WHEN loaded_at > first_loaded THEN row_id END)::BIGINT AS redeliveries,
       min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       count(*) FILTER (WHERE order_date IS NOT NULL
                        AND date_diff('microsecond', order_date, loaded_at) > 7 * 86400000000)::BIGINT AS late_rows
FROM order_lines JOIN f USING (row_id)
GROUP BY source_file
