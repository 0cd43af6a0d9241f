-- uses: first_messages
SELECT time_bucket(INTERVAL 10 MINUTE, event_time + INTERVAL 7 HOUR) - to_minutes(earlier) AS window_start,
    service_type,
    count(*) AS order_count, count(*) FILTER (traffic_congestion_index >= 6) AS congested_orders,
    avg(distance_km) AS avg_distance_km, avg(traffic_congestion_index) AS avg_traffic
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM first_messages WHERE service_type IN ('3h', '5h'))
GROUP BY ALL
