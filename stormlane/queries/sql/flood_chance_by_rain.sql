-- uses: hourly_context, reports_at_points
WITH recent AS (
    SELECT hour_timestamp, round(sum(greatest(prcp_mm, 0)) OVER last_hours, 6) AS fallen,
        CASE WHEN fallen >= 50 THEN 50 WHEN fallen >= 25 THEN 25 WHEN fallen >= 10 THEN 10
             WHEN fallen >= 1 THEN 1 ELSE 0 END AS from_mm
    FROM hourly_context
    WHERE prcp_mm IS NOT NULL
    WINDOW last_hours AS (ORDER BY hour_timestamp RANGE INTERVAL 2 HOUR PRECEDING)
    QUALIFY count(*) OVER last_hours = 3
), followed AS (
    SELECT flood_point_id, from_mm, count(DISTINCT recent.hour_timestamp) AS floods
    FROM recent
    JOIN reports_at_points AS wet ON date_diff('hour', recent.hour_timestamp, wet.hour_timestamp) IN (1, 2)
    GROUP BY ALL
)
SELECT flood_point_id, nominal_severity, from_mm, hour_count, coalesce(floods, 0) AS followed_by_flood,
    followed_by_flood / hour_count AS flood_chance
FROM (SELECT * FROM flood_points, (SELECT from_mm, count(*) AS hour_count FROM recent GROUP BY ALL))
LEFT JOIN followed USING (flood_point_id, from_mm)
