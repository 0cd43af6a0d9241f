-- uses: order_fields
SELECT msg_id, received_at,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN event_time IS NULL THEN 'no_time'
         WHEN received_at > event_time + INTERVAL 10 MINUTE THEN 'late' WHEN received_at < event_time THEN 'early'
         ELSE 'ok' END AS status,
    * EXCLUDE (msg_id, received_at, file_name, doc, written)
FROM order_fields
