-- uses: segmented_orders
SELECT economic_segment AS context_segment, count(*) AS order_volume, avg(actual_duration_min) AS avg_time_mins,
    avg(delivery_fee_avg_vnd / nullif(actual_duration_min, 0)) AS income_per_min_raw,
    avg(traffic_congestion_index) AS avg_traffic
FROM segmented_orders
GROUP BY ALL
