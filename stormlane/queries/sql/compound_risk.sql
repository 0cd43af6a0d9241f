-- uses: fast_orders
SELECT risk_segment, count(*) AS order_volume, avg(delay_min) AS avg_delay_min,
    avg(traffic_congestion_index) AS avg_traffic_index, 100 * avg(is_late) AS late_probability_pct
FROM fast_orders
GROUP BY ALL
