-- uses: fast_orders
SELECT service_type, rain_level, count(*) AS late_order_count,
    avg(flood_avg_severity) AS avg_flood_severity_at_delivery
FROM fast_orders
WHERE is_late = 1
GROUP BY ALL
