-- uses: clean_flood_reports
SELECT hour_timestamp, street, district, lat, lng, avg(depth_cm) AS flood_avg_depth_cm,
    avg(severity_score) AS flood_avg_severity, avg(duration_min) AS flood_avg_duration,
    count(flood_id) AS point_report_count, 1 AS has_flood
FROM clean_flood_reports
GROUP BY hour_timestamp, street, district, lat, lng
