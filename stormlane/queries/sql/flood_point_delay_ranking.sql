-- uses: fast_orders, clean_flood_reports
WITH wet_hours AS (
    SELECT DISTINCT flood_point_id, hour_timestamp, true AS wet
    FROM clean_flood_reports, flood_points
    WHERE depth_cm > 0 AND 2 * 6371000 * asin(sqrt(pow(sin(radians(latitude - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lng) / 2), 2))) <= 300
), around AS (
    SELECT flood_point_id, hour_timestamp, is_late, delay_min
    FROM fast_orders, flood_points
    WHERE delay_min IS NOT NULL AND try(2 * 6371000 * asin(sqrt(pow(sin(radians(latitude - receiver_lat) / 2), 2)
        + cos(radians(receiver_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - receiver_lng) / 2), 2))))
        <= 1000
)
SELECT flood_point_id,
    count(delay_min) FILTER (wet) AS wet_orders, count(*) FILTER (wet AND is_late = 1) AS wet_late,
    count(delay_min) FILTER (wet IS NULL) AS dry_orders, count(*) FILTER (wet IS NULL AND is_late = 1) AS dry_late,
    avg(delay_min) FILTER (wet) AS wet_avg_delay_min, avg(delay_min) FILTER (wet IS NULL) AS dry_avg_delay_min,
    (rank() OVER (ORDER BY count(*) FILTER (wet AND is_late = 1) DESC))::INT AS impact_rank
FROM flood_points
LEFT JOIN around USING (flood_point_id)
LEFT JOIN wet_hours USING (flood_point_id, hour_timestamp)
GROUP BY flood_point_id
