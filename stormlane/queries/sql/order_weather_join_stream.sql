-- uses: parse_order_messages, readings_on_time
SELECT msg_id AS order_msg_id, weather_msg_id, order_id, service_type, event_time AS order_time, weather_time,
    distance_km AS shipping_km, pow(traffic_congestion_index, 2) AS traffic_penalty,
    (hour(event_time + INTERVAL 7 HOUR) IN (7, 8, 9, 16, 17, 18, 19))::INT AS is_peak_hour,
    prcp_mm, if(prcp_mm > 10, 'rain', 'normal') AS context
FROM parse_order_messages
JOIN readings_on_time ON weather_time BETWEEN event_time - INTERVAL 10 MINUTE AND event_time + INTERVAL 10 MINUTE
WHERE status = 'ok'
