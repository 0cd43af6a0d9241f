-- uses: fast_orders
SELECT coalesce(service, 'all') AS service_type, coalesce(peak, 'all') AS period, coalesce(rain, 'all') AS rain_level,
    coalesce(flood, 'all') AS flood_state, count(*) AS order_count, sum(is_late)::BIGINT AS late_count,
    100 * avg(is_late) AS late_rate_pct, avg(delay_min) AS avg_delay_min
FROM (
    SELECT service_type AS service, if(is_peak_hour = 1, 'peak', 'off_peak') AS peak, rain_level AS rain,
        if(has_flood = 1, 'flood', 'dry') AS flood, is_late, delay_min
    FROM fast_orders
    WHERE created_at IS NOT NULL
)
GROUP BY CUBE (service, peak, rain, flood)
HAVING count(*) > 0
