-- uses: clean_orders, clean_flood_reports
WITH pairs AS (
    SELECT number, order_id, created_at, depth_cm, severity_score, least(
        CASE WHEN sender_lat BETWEEN 10.4 AND 11.2 AND sender_lng BETWEEN 106.3 AND 107.1
        THEN 2 * 6371000 * asin(sqrt(pow(sin(radians(lat - sender_lat) / 2), 2)
        + cos(radians(sender_lat)) * cos(radians(lat)) * pow(sin(radians(lng - sender_lng) / 2), 2))) END,
        CASE WHEN receiver_lat BETWEEN 10.4 AND 11.2 AND receiver_lng BETWEEN 106.3 AND 107.1
        THEN 2 * 6371000 * asin(sqrt(pow(sin(radians(lat - receiver_lat) / 2), 2)
        + cos(radians(receiver_lat)) * cos(radians(lat)) * pow(sin(radians(lng - receiver_lng) / 2), 2))) END
    ) AS metres
    FROM (SELECT row_number() OVER () AS number, * FROM clean_orders)
    LEFT JOIN clean_flood_reports USING (hour_timestamp)
)
SELECT order_id, created_at, count(*) FILTER (metres <= 1000) AS report_count,
    min(metres) FILTER (metres <= 1000) AS nearest_m, max(depth_cm) FILTER (metres <= 1000) AS max_depth_cm,
    avg(severity_score) FILTER (metres <= 1000) AS avg_severity
FROM pairs
GROUP BY number, order_id, created_at
