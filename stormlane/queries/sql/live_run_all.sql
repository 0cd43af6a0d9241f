-- uses: order_file_intake, readings_on_time
WITH on_time AS (
    SELECT order_file_intake.*
    FROM order_file_intake
    JOIN order_messages USING (msg_id)
    WHERE received_at BETWEEN created_at AND created_at + INTERVAL 10 MINUTE
), scorable AS (
    SELECT * FROM on_time
    WHERE service_type IN ('3h', '5h') AND distance_km IS NOT NULL AND traffic_congestion_index IS NOT NULL
)
SELECT 'files_seen' AS stage, count(*) AS row_count FROM order_messages
UNION ALL SELECT 'orders_published', count(*) FROM order_file_intake
UNION ALL SELECT 'orders_on_time', count(*) FROM on_time
UNION ALL SELECT 'orders_scorable', count(*) FROM scorable
UNION ALL SELECT 'readings_on_time', count(*) FROM readings_on_time
UNION ALL SELECT 'etas_published', count(*)
FROM scorable
JOIN readings_on_time ON weather_time BETWEEN created_at - INTERVAL 10 MINUTE AND created_at + INTERVAL 10 MINUTE
