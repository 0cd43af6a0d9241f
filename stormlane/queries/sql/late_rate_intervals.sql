-- uses: fast_orders
WITH rates AS (
    SELECT service_type, risk_segment, count(*) AS n, avg(is_late) AS p, 1.96::DOUBLE AS z
    FROM fast_orders
    WHERE delay_min IS NOT NULL
    GROUP BY service_type, risk_segment
), bounds AS (
    SELECT service_type, risk_segment, n AS order_count, p AS late_rate,
        if(p = 0, 0, (2 * n * p + z * z - z * sqrt(z * z + 4 * n * p * (1 - p))) / (2 * (n + z * z))) AS lower_bound,
        if(p = 1, 1, (2 * n * p + z * z + z * sqrt(z * z + 4 * n * p * (1 - p))) / (2 * (n + z * z))) AS upper_bound
    FROM rates
)
SELECT b.*,
    CASE WHEN b.risk_segment = 'NORMAL' OR normal.order_count IS NULL THEN NULL
         WHEN b.lower_bound > normal.upper_bound THEN 'higher' WHEN b.upper_bound < normal.lower_bound THEN 'lower'
         ELSE 'unclear' END AS versus_normal
FROM bounds b
LEFT JOIN (SELECT * FROM bounds WHERE risk_segment = 'NORMAL') normal USING (service_type)
