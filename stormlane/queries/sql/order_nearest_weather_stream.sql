-- uses: first_messages, readings_on_time
SELECT order_id, msg_id AS order_msg_id, event_time AS order_time, service_type, weather_msg_id, weather_time, prcp_mm,
    if(prcp_mm > 10, 'rain', 'normal') AS context
FROM first_messages
LEFT JOIN readings_on_time ON weather_time BETWEEN event_time - INTERVAL 10 MINUTE AND event_time + INTERVAL 10 MINUTE
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY abs(epoch_us(weather_time) - epoch_us(event_time)), weather_time, weather_msg_id
)
