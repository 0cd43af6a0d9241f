WITH messages AS (
    SELECT 'order' AS feed, msg_id, received_at, payload FROM order_messages
    UNION ALL SELECT 'weather', msg_id, received_at, payload FROM weather_messages
    UNION ALL SELECT 'flood', msg_id, received_at, payload FROM flood_messages
), waits AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY feed ORDER BY received_at, msg_id) AS us
    FROM messages
)
SELECT feed, (received_at + INTERVAL 7 HOUR)::DATE AS arrival_date, count(*) AS message_count,
    count(*) - count(payload) AS null_payloads, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at, max(us) / 1e6 AS longest_silence_sec
FROM waits
GROUP BY ALL
