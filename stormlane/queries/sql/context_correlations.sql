-- uses: fast_orders
WITH measures AS (
    SELECT unnest(['prcp_mm', 'flood_avg_severity', 'traffic_congestion_index', 'shipping_distance', 'weight',
        'actual_duration_min', 'delay_min']) AS name, unnest(range(1, 8)) AS place
), trips AS (
    SELECT [prcp_mm, flood_avg_severity, traffic_congestion_index, shipping_distance, weight, actual_duration_min,
        delay_min] AS v
    FROM fast_orders
    WHERE actual_duration_min > 0 AND actual_duration_min <= 1440
)
SELECT a.name AS measure_a, b.name AS measure_b, count(v) AS pair_count,
    CASE WHEN min(v[a.place]) < max(v[a.place]) AND min(v[b.place]) < max(v[b.place])
         THEN corr(v[a.place], v[b.place]) END AS correlation
FROM measures a
JOIN measures b ON a.place < b.place
LEFT JOIN trips ON v[a.place] IS NOT NULL AND v[b.place] IS NOT NULL
GROUP BY a.name, b.name
