-- uses: reports_at_points
SELECT flood_point_id, nominal_severity, count(depth_cm) AS report_count,
    count(DISTINCT hour_timestamp) AS flooded_hours, count(DISTINCT reported_at::DATE) AS flooded_days,
    max(depth_cm) AS max_depth_cm, avg(depth_cm) AS avg_depth_cm, max(reported_at) AS last_reported_at
FROM flood_points
LEFT JOIN reports_at_points USING (flood_point_id)
GROUP BY ALL
