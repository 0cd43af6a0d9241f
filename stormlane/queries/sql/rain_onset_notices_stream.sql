-- uses: first_messages, readings_on_time
WITH onsets AS (
    SELECT weather_time AS onset_time, rain
    FROM (SELECT weather_time, max(prcp_mm) AS rain FROM readings_on_time WHERE prcp_mm IS NOT NULL GROUP BY ALL)
    QUALIFY rain > 5 AND coalesce(lag(rain) OVER (ORDER BY weather_time), 0) <= 5
), open_orders AS (
    SELECT *, event_time + to_minutes(if(service_type = '3h', 180, 300)) AS due
    FROM first_messages
    WHERE service_type IN ('3h', '5h')
)
SELECT order_id, onset_time, service_type, rain AS prcp_mm,
    (epoch_us(due) - epoch_us(onset_time)) / 60e6 AS minutes_left
FROM open_orders
JOIN onsets ON onset_time >= event_time AND onset_time < due
