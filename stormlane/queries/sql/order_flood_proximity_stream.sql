-- uses: parse_order_messages, water_levels
WITH pairs AS (
    SELECT o.msg_id, order_id, event_time, depth_cm, depth_cm > 0 AND 1000 >= least(
        CASE WHEN sender_lat BETWEEN 10.4 AND 11.2 AND sender_lng BETWEEN 106.3 AND 107.1
        THEN 2 * 6371000 * asin(sqrt(pow(sin(radians(lat - sender_lat) / 2), 2)
        + cos(radians(sender_lat)) * cos(radians(lat)) * pow(sin(radians(lng - sender_lng) / 2), 2))) END,
        CASE WHEN receiver_lat BETWEEN 10.4 AND 11.2 AND receiver_lng BETWEEN 106.3 AND 107.1
        THEN 2 * 6371000 * asin(sqrt(pow(sin(radians(lat - receiver_lat) / 2), 2)
        + cos(radians(receiver_lat)) * cos(radians(lat)) * pow(sin(radians(lng - receiver_lng) / 2), 2))) END
    ) AS matches
    FROM (SELECT * FROM parse_order_messages WHERE status = 'ok') o
    LEFT JOIN water_levels w
        ON w.received_at BETWEEN event_time - INTERVAL 10 MINUTE AND event_time + INTERVAL 10 MINUTE
)
SELECT msg_id, order_id, event_time AS order_time, count(*) FILTER (matches) AS sighting_count,
    max(depth_cm) FILTER (matches) AS max_depth_cm
FROM pairs
GROUP BY ALL
