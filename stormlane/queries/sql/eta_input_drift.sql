-- uses: eta_features, parse_order_messages
WITH orders AS (
    SELECT NULL::DATE AS order_date, service_type, shipping_km, traffic_penalty
    FROM eta_features
    WHERE sla_compliant = 1
    UNION ALL
    SELECT (event_time + INTERVAL 7 HOUR)::DATE, service_type, distance_km, pow(traffic_congestion_index, 2)
    FROM parse_order_messages
    WHERE status = 'ok'
), binned AS (
    SELECT order_date, service_type, unnest(['shipping_km', 'traffic_penalty']) AS input,
        unnest([len([edge FOR edge IN [1, 2, 4, 8, 16] IF shipping_km >= edge]),
                len([edge FOR edge IN [4, 16, 36, 64, 100] IF traffic_penalty >= edge])]) AS own_bin
    FROM orders
    WHERE shipping_km IS NOT NULL AND traffic_penalty IS NOT NULL
), shares AS (
    SELECT order_date, service_type, input, bin, count(*) AS order_count,
        (count(*) FILTER (own_bin = bin) + 0.5::DOUBLE) / (count(*) + 3) AS share
    FROM binned, range(6) AS bins(bin)
    GROUP BY ALL
)
SELECT live.order_date, service_type, input, live.order_count,
    sum((live.share - trained.share) * ln(live.share / trained.share)) AS stability_index,
    CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'shifting'
         ELSE 'drifted' END AS verdict
FROM shares AS live
JOIN shares AS trained USING (service_type, input, bin)
WHERE live.order_date IS NOT NULL AND trained.order_date IS NULL
GROUP BY live.order_date, service_type, input, live.order_count
