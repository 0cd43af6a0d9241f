-- uses: final_features
SELECT count(*) AS pair_count,
    CASE WHEN min(flood_avg_severity) < max(flood_avg_severity)
         AND min(actual_duration_min) < max(actual_duration_min)
         THEN corr(flood_avg_severity, actual_duration_min) END AS corr_severity_duration
FROM final_features
WHERE has_flood = 1 AND actual_duration_min IS NOT NULL
