-- uses: segmented_orders
WITH active AS (
    SELECT shipper, month_start,
        CASE WHEN sum(has_flood) = 0 THEN 'none' WHEN 5 * sum(has_flood) >= count(*) THEN 'high' ELSE 'low' END
            AS exposure
    FROM segmented_orders
    WHERE shipper IS NOT NULL AND created_at IS NOT NULL
    GROUP BY shipper, month_start
)
SELECT a.month_start, a.exposure, count(*) AS driver_count,
    count(*) FILTER (a.month_start = first_month) AS new_drivers,
    count(later.shipper) AS retained_drivers, count(later.shipper) / count(*) AS retention_rate
FROM active a
JOIN (SELECT shipper, min(month_start) AS first_month FROM active GROUP BY ALL) careers ON careers.shipper = a.shipper
LEFT JOIN active later ON later.shipper = a.shipper AND later.month_start = a.month_start + INTERVAL 1 MONTH
WHERE a.month_start < (SELECT max(month_start) FROM active)
GROUP BY ALL
