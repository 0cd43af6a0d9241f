-- uses: clean_orders, weather_versions, market_versions, flood_hourly
SELECT o.*,
    w.* EXCLUDE (observed_at, hour_timestamp, versions),
    coalesce(f.flood_avg_depth_cm, 0) AS flood_avg_depth_cm,
    f.flood_max_depth_cm,
    coalesce(f.flood_avg_severity, 0) AS flood_avg_severity,
    coalesce(f.avg_rainfall_trigger_mm, 0) AS avg_rainfall_trigger_mm,
    coalesce(f.flood_point_count, 0) AS flood_point_count,
    coalesce(f.has_flood, 0) AS has_flood,
    m.* EXCLUDE (observed_at, hour_timestamp, congestion_level, versions),
    round((floor(epoch(delivered_at)) - floor(epoch(created_at))) / 60, 2) AS actual_duration_min,
    round((floor(epoch(expected_delivery_time)) - floor(epoch(created_at))) / 60, 2) AS expected_duration_min,
    round(actual_duration_min - expected_duration_min, 2) AS delay_min,
    CASE WHEN delay_min > 0 THEN 1 ELSE 0 END AS is_late,
    hour(created_at)::INT AS order_hour,
    (dayofweek(created_at) + 1)::INT AS order_dow,
    CASE WHEN prcp_mm IS NULL OR prcp_mm = 0 THEN 'no_rain' WHEN prcp_mm < 2.5 THEN 'light'
         WHEN prcp_mm < 7.5 THEN 'moderate' ELSE 'heavy' END AS rain_level
FROM clean_orders o
LEFT JOIN (SELECT * FROM weather_versions WHERE versions = 1) w ON w.hour_timestamp = o.hour_timestamp
LEFT JOIN (SELECT * FROM market_versions WHERE versions = 1) m ON m.hour_timestamp = o.hour_timestamp
LEFT JOIN flood_hourly f ON f.hour_timestamp = o.hour_timestamp
