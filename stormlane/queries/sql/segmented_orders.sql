-- uses: final_features
SELECT *,
    CASE WHEN prcp_mm > 5 AND has_flood = 1 THEN 'CRITICAL_Rain_Flood' WHEN prcp_mm > 5 THEN 'HIGH_Rain_Only'
         WHEN has_flood = 1 THEN 'STRESS_Flood_Only' ELSE 'NORMAL' END AS risk_segment,
    CASE WHEN is_heavy_rain = 1 AND has_flood = 1 THEN 'rain_flood' WHEN has_flood = 1 THEN 'flood_only'
         WHEN is_heavy_rain = 1 THEN 'rain_only' ELSE 'normal' END AS economic_segment,
    CASE WHEN prcp_mm > 5 AND has_flood = 1 THEN 'rain_flood' WHEN has_flood = 1 THEN 'flood_only'
         WHEN prcp_mm > 5 OR condition_label IN ('Heavy Rain', 'Thunderstorm') THEN 'rain_only'
         ELSE 'normal' END AS spatial_segment,
    CASE WHEN flood_avg_depth_cm > 0 THEN 'flood_only' ELSE 'normal' END AS training_segment,
    CASE WHEN has_flood = 1 THEN 'flood_only' WHEN is_heavy_rain = 1 THEN 'rain_only'
         ELSE 'normal' END AS three_way_segment,
    CASE WHEN prcp_mm > 10 THEN 'rain' ELSE 'normal' END AS live_segment,
    coalesce(actual_duration_min <= CASE service_type WHEN '3h' THEN 240 WHEN '5h' THEN 360 END, false)::INT
        AS sla_compliant,
    coalesce(order_hour BETWEEN 7 AND 9 OR order_hour BETWEEN 16 AND 19, false)::INT AS is_peak_hour,
    date_trunc('month', created_at)::DATE AS month_start
FROM final_features
