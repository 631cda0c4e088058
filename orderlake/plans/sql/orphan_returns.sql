SELECT returned, order_id, market, count(*)::BIGINT AS records
FROM order_returns r
WHERE r.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = r.order_id)
GROUP BY returned, order_id, market
