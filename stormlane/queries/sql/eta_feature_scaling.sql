-- uses: eta_features
WITH long AS (
    SELECT service_type, context_segment,
        unnest(['shipping_km', 'traffic_penalty', 'flood_severity', 'flood_peak_interaction',
                'is_peak_hour']) AS feature,
        unnest([shipping_km, traffic_penalty, flood_severity, flood_peak_interaction, is_peak_hour]) AS v
    FROM eta_features
    WHERE sla_compliant = 1 AND shipping_km IS NOT NULL AND traffic_penalty IS NOT NULL
)
SELECT service_type, context_segment, feature, count(*) AS row_count, avg(v) AS mean_value,
    if(min(v) < max(v), stddev_samp(v), 0) AS std_value,
    if(min(v) < max(v), (min(v) - avg(v)) / stddev_samp(v), 0) AS min_scaled,
    if(min(v) < max(v), (max(v) - avg(v)) / stddev_samp(v), 0) AS max_scaled
FROM long
GROUP BY service_type, context_segment, feature
