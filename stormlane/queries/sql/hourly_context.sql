-- uses: weather_versions, market_versions, flood_hourly
WITH hours AS (
    SELECT hour_timestamp FROM weather_versions
    UNION SELECT hour_timestamp FROM market_versions
    UNION SELECT hour_timestamp FROM flood_hourly
)
SELECT hour_timestamp,
    CASE WHEN w.versions = 1 THEN 'ok' WHEN hour_timestamp IN (SELECT hour_timestamp FROM weather_versions)
         THEN 'conflict' ELSE 'missing' END AS weather_status,
    CASE WHEN m.versions = 1 THEN 'ok' WHEN hour_timestamp IN (SELECT hour_timestamp FROM market_versions)
         THEN 'conflict' ELSE 'missing' END AS market_status,
    prcp_mm, condition_label, is_heavy_rain,
    traffic_congestion_index, delivery_fee_avg_vnd, fuel_price_vnd_liter, active_delivery_vehicles,
    coalesce(has_flood, 0) AS has_flood,
    coalesce(flood_avg_depth_cm, 0) AS flood_avg_depth_cm,
    coalesce(flood_avg_severity, 0) AS flood_avg_severity
FROM hours
LEFT JOIN (SELECT * FROM weather_versions WHERE versions = 1) w USING (hour_timestamp)
LEFT JOIN (SELECT * FROM market_versions WHERE versions = 1) m USING (hour_timestamp)
LEFT JOIN flood_hourly USING (hour_timestamp)
