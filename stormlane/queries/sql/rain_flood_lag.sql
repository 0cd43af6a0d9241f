-- uses: hourly_context
WITH shifted AS (
    SELECT lag_hours, prcp_mm, hour_timestamp + to_hours(lag_hours) AS hour_timestamp
    FROM (SELECT *, unnest(range(13)) AS lag_hours FROM hourly_context WHERE prcp_mm IS NOT NULL)
), pairs AS (
    SELECT lag_hours, s.prcp_mm AS rain, coalesce(has_flood, 0) AS flooded, coalesce(flood_avg_depth_cm, 0) AS depth
    FROM shifted s
    LEFT JOIN hourly_context USING (hour_timestamp)
)
SELECT lag_hours::INT AS lag_hours, count(rain) AS hour_count,
    CASE WHEN min(rain) < max(rain) AND min(depth) < max(depth)
         THEN corr(rain, depth) END AS correlation,
    avg(flooded) FILTER (rain > 5) AS flood_rate_after_heavy, avg(flooded) FILTER (rain = 0) AS flood_rate_after_dry
FROM range(13) lags(lag_hours)
LEFT JOIN pairs USING (lag_hours)
GROUP BY 1
