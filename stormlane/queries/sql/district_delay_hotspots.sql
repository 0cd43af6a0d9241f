-- uses: fast_orders
WITH placed AS (
    SELECT is_late, has_flood, flood_avg_severity, min([
        2 * 6371000 * asin(sqrt(pow(sin(radians(latitude - receiver_lat) / 2), 2)
        + cos(radians(receiver_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - receiver_lng) / 2), 2))),
        place
    ])[2] AS place
    FROM (
        SELECT row_number() OVER () AS number, * FROM fast_orders
        WHERE receiver_lat BETWEEN 10.4 AND 11.2 AND receiver_lng BETWEEN 106.3 AND 107.1
    ), (SELECT row_number() OVER (ORDER BY flood_point_id) AS place, * FROM flood_points)
    GROUP BY number, is_late, has_flood, flood_avg_severity
)
SELECT district, count(*) AS order_count, sum(is_late)::BIGINT AS late_count,
    sum(is_late * has_flood)::BIGINT AS late_flooded_count, 100 * avg(is_late) AS late_rate_pct,
    avg(flood_avg_severity) FILTER (is_late = 1) AS avg_late_severity,
    (rank() OVER (ORDER BY sum(is_late) DESC))::INT AS hotspot_rank
FROM placed
JOIN (SELECT row_number() OVER (ORDER BY flood_point_id) AS place, district FROM flood_points) USING (place)
GROUP BY district
