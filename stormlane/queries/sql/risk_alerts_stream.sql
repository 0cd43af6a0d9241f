-- uses: first_messages, readings_on_time, order_flood_proximity_stream
WITH rain AS (
    SELECT msg_id, max(prcp_mm) AS max_prcp_mm
    FROM first_messages
    LEFT JOIN readings_on_time
        ON weather_time BETWEEN event_time - INTERVAL 10 MINUTE AND event_time + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT order_id, order_time,
    CASE WHEN max_depth_cm IS NULL THEN 'rain' WHEN max_prcp_mm > 5 THEN 'rain_flood' ELSE 'flood' END AS reason,
    max_prcp_mm, max_depth_cm
FROM rain
JOIN order_flood_proximity_stream USING (msg_id)
WHERE max_prcp_mm > 5 OR max_depth_cm IS NOT NULL
