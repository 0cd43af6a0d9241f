-- uses: parse_weather_messages, weather_versions
WITH live AS (
    SELECT date_trunc('hour', event_time + INTERVAL 7 HOUR) AS hour_timestamp, 'live' AS origin,
        count(*) AS reading_count, coalesce(avg(prcp_mm), 0) AS prcp_mm, avg(temp_c) AS temp_c
    FROM (
        SELECT * FROM parse_weather_messages
        WHERE status IN ('ok', 'late')
        QUALIFY row_number() OVER (PARTITION BY event_time ORDER BY received_at DESC, msg_id DESC) = 1
    )
    GROUP BY 1
)
SELECT * FROM live
UNION ALL
SELECT hour_timestamp, 'station', 0, prcp_mm, temp_c
FROM weather_versions
WHERE versions = 1 AND hour_timestamp NOT IN (SELECT hour_timestamp FROM live)
