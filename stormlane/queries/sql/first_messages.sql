-- uses: parse_order_messages
SELECT *
FROM parse_order_messages
WHERE status = 'ok' AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, msg_id) = 1
