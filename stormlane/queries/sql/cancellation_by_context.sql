-- uses: final_features
WITH once AS (
    SELECT rain_level, has_flood,
        coalesce(bool_or(lower(trim(order_status, ' ')) = 'cancelled') OVER (PARTITION BY order_id), false) AS cancelled
    FROM final_features
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at NULLS LAST) = 1
), rates AS (
    SELECT rain_level, has_flood, count(*) AS order_count, count(*) FILTER (cancelled) AS cancelled_count,
        100 * avg(cancelled::INT) AS cancel_rate_pct
    FROM once
    GROUP BY ALL
)
SELECT *,
    cancel_rate_pct / (SELECT nullif(cancel_rate_pct, 0) FROM rates
                       WHERE rain_level = 'no_rain' AND has_flood = 0) AS lift
FROM rates
