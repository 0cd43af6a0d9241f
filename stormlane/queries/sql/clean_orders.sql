SELECT * REPLACE (
        created_at + INTERVAL 7 HOUR AS created_at,
        delivered_at + INTERVAL 7 HOUR AS delivered_at,
        expected_delivery_time + INTERVAL 7 HOUR AS expected_delivery_time,
        CASE WHEN isfinite(sender_lat) THEN sender_lat END AS sender_lat,
        CASE WHEN isfinite(sender_lng) THEN sender_lng END AS sender_lng,
        CASE WHEN isfinite(receiver_lat) THEN receiver_lat END AS receiver_lat,
        CASE WHEN isfinite(receiver_lng) THEN receiver_lng END AS receiver_lng,
        CASE WHEN isfinite(shipping_distance) THEN shipping_distance END AS shipping_distance,
        CASE WHEN isfinite(weight) THEN weight END AS weight
    ),
    date_trunc('hour', created_at + INTERVAL 7 HOUR) AS hour_timestamp
FROM deliveries
