-- uses: segmented_orders
SELECT spatial_segment AS context_segment,
    count(*) FILTER (actual_duration_min > 0) AS volume,
    avg(shipping_distance) FILTER (actual_duration_min > 0) AS avg_distance_m,
    avg(actual_duration_min) FILTER (actual_duration_min > 0) AS avg_duration_min,
    avg(shipping_distance / nullif(actual_duration_min, 0)) FILTER (actual_duration_min > 0) AS avg_efficiency,
    avg(traffic_congestion_index) FILTER (actual_duration_min > 0) AS avg_traffic,
    avg(shipping_distance) AS avg_distance_all_m
FROM segmented_orders
GROUP BY ALL
