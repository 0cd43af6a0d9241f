-- uses: final_features
SELECT created_at::DATE AS order_date, count(*) AS order_count, count(*) FILTER (is_late = 1) AS late_count,
    count(*) FILTER (has_flood = 1) AS flooded_count, avg(delay_min) AS avg_delay_min,
    avg(flood_avg_severity) AS avg_flood_severity
FROM final_features
GROUP BY ALL
