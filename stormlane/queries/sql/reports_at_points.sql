-- uses: clean_flood_reports
SELECT flood_point_id, reported_at, hour_timestamp, depth_cm,
    2 * 6371000 * asin(sqrt(pow(sin(radians(latitude - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lng) / 2), 2))) AS metres
FROM (SELECT row_number() OVER () AS number, * FROM clean_flood_reports), flood_points
WHERE reported_at IS NOT NULL AND depth_cm > 0 AND metres <= 300
QUALIFY row_number() OVER (PARTITION BY number ORDER BY metres, flood_point_id) = 1
