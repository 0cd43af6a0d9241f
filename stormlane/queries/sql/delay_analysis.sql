-- uses: fast_orders
SELECT service_type, rain_level, count(*) AS total_orders, avg(delay_min) AS avg_delay_min,
    100 * avg(is_late) AS late_rate_percentage, avg(prcp_mm) AS avg_actual_prcp
FROM fast_orders
GROUP BY ALL
