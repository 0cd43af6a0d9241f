-- uses: clean_flood_reports
SELECT hour_timestamp, count(*) AS report_count, avg(severity_score) AS avg_weighted_severity,
    avg(depth_cm * duration_min / 100) AS avg_product_severity, avg(duration_min) AS avg_duration_min
FROM clean_flood_reports
WHERE hour_timestamp IS NOT NULL AND depth_cm IS NOT NULL AND duration_min IS NOT NULL
GROUP BY ALL
