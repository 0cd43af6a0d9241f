-- uses: clean_flood_reports
SELECT hour_timestamp, avg(depth_cm) AS flood_avg_depth_cm, max(depth_cm) AS flood_max_depth_cm,
    avg(severity_score) AS flood_avg_severity, avg(rainfall_trigger_mm) AS avg_rainfall_trigger_mm,
    count(flood_id) AS flood_point_count, (count(flood_id) > 0)::INT AS has_flood
FROM clean_flood_reports
WHERE hour_timestamp IS NOT NULL
GROUP BY ALL
