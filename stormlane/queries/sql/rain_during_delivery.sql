-- uses: clean_orders, hourly_context
WITH touched AS (
    SELECT *, unnest(range(date_trunc('hour', created_at), delivered_at, INTERVAL 1 HOUR)) AS hour_timestamp
    FROM (
        SELECT row_number() OVER () AS trip, order_id, created_at, delivered_at
        FROM clean_orders
        WHERE delivered_at > created_at
    )
)
SELECT order_id, created_at, delivered_at, count(*) AS hours_touched,
    sum(coalesce(prcp_mm, 0) * (epoch_us(least(delivered_at, hour_timestamp + INTERVAL 1 HOUR))
        - epoch_us(greatest(created_at, hour_timestamp))) / 3600e6) AS rain_mm,
    max(prcp_mm) AS max_prcp_mm, count(*) FILTER (has_flood = 1) AS flood_hours,
    count(*) - count(prcp_mm) AS unknown_hours
FROM touched
LEFT JOIN hourly_context USING (hour_timestamp)
GROUP BY trip, order_id, created_at, delivered_at
