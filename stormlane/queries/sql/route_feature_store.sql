-- uses: fast_orders
WITH profiles AS (
    SELECT floor(50 * sender_lat)::INT AS from_lat_cell, floor(50 * sender_lng)::INT AS from_lng_cell,
        floor(50 * receiver_lat)::INT AS to_lat_cell, floor(50 * receiver_lng)::INT AS to_lng_cell, has_flood,
        count(*) AS trip_count, avg(shipping_distance) AS avg_distance_m, avg(actual_duration_min) AS avg_duration_min,
        avg(shipping_distance / actual_duration_min) AS avg_efficiency, avg(is_late) AS late_rate
    FROM fast_orders
    WHERE shipping_distance > 0 AND actual_duration_min > 0 AND actual_duration_min <= 1440
      AND sender_lat BETWEEN 10.4 AND 11.2 AND sender_lng BETWEEN 106.3 AND 107.1
      AND receiver_lat BETWEEN 10.4 AND 11.2 AND receiver_lng BETWEEN 106.3 AND 107.1
    GROUP BY ALL
)
SELECT p.*, CASE WHEN p.has_flood = 1 THEN p.avg_duration_min / dry.avg_duration_min END AS slowdown
FROM profiles p
LEFT JOIN (SELECT * FROM profiles WHERE has_flood = 0) dry
    USING (from_lat_cell, from_lng_cell, to_lat_cell, to_lng_cell)
