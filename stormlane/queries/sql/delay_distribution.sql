-- uses: fast_orders
SELECT service_type, over_5mm, has_flood, count(*) AS order_count, avg(delay_min) AS mean_delay,
    quantile_cont(delay_min, 0.5) AS median_delay, quantile_cont(delay_min, 0.9) AS p90_delay,
    var_samp(delay_min) AS delay_variance,
    CASE WHEN count(*) > 2 AND min(delay_min) < max(delay_min)
         THEN avg(pow(deviation, 3)) / pow(avg(pow(deviation, 2)), 1.5) END AS delay_skewness
FROM (
    SELECT *, delay_min - avg(delay_min) OVER (PARTITION BY service_type, over_5mm, has_flood) AS deviation
    FROM (SELECT *, coalesce(prcp_mm > 5, false) AS over_5mm FROM fast_orders WHERE delay_min IS NOT NULL)
)
GROUP BY ALL
