-- uses: segmented_orders
SELECT order_id, created_at, month(created_at)::INT AS order_month,
    coalesce(rain_level = 'heavy' OR coco_code BETWEEN 23 AND 27, false)::INT AS is_extreme_weather,
    has_flood AS is_flooded,
    coalesce(traffic_congestion_index >= 6, false)::INT AS is_high_congestion,
    sla_compliant
FROM segmented_orders
