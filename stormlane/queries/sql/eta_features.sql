-- uses: fast_orders
SELECT order_id, created_at, service_type, actual_duration_min, shipping_distance / 1000 AS shipping_km,
    pow(traffic_congestion_index, 2) AS traffic_penalty, is_peak_hour, (flood_avg_depth_cm > 0)::INT AS has_flood,
    flood_avg_severity AS flood_severity, (flood_avg_depth_cm > 0)::INT * is_peak_hour AS flood_peak_interaction,
    training_segment AS context_segment, sla_compliant, weight, avg_vehicle_speed_kmh, active_delivery_vehicles,
    is_heavy_rain
FROM fast_orders
WHERE actual_duration_min <= 1440
