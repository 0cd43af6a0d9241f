-- uses: fast_orders
WITH months AS (
    SELECT service_type, month_start, count(*) AS order_count, 100 * avg(is_late) AS late_rate_pct,
        100 * avg(has_flood) AS flooded_pct, 100 * avg(sla_compliant) AS sla_pct
    FROM fast_orders
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, a.late_rate_pct AS prev_month_late_pct, b.late_rate_pct AS prev_year_late_pct
FROM months m
LEFT JOIN months a ON a.service_type = m.service_type AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months b ON b.service_type = m.service_type AND b.month_start = m.month_start - INTERVAL 12 MONTH
