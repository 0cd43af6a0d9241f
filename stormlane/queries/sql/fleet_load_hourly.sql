-- uses: clean_orders, hourly_context
WITH changes AS (
    SELECT created_at AS instant, 1 AS change FROM clean_orders WHERE delivered_at > created_at
    UNION ALL SELECT delivered_at, -1 FROM clean_orders WHERE delivered_at > created_at
    UNION ALL SELECT hour_timestamp, 0 FROM hourly_context
), levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS open_orders FROM changes GROUP BY instant
), hours AS (
    SELECT date_trunc('hour', instant) AS hour_timestamp, arg_min(open_orders, instant)::BIGINT AS open_at_start,
        max(open_orders)::BIGINT AS peak_open
    FROM levels
    GROUP BY ALL
)
SELECT hour_timestamp, has_flood, active_delivery_vehicles, coalesce(created, 0) AS created_orders, open_at_start,
    peak_open, CASE WHEN active_delivery_vehicles > 0 THEN peak_open / active_delivery_vehicles END AS peak_per_vehicle
FROM hourly_context
JOIN hours USING (hour_timestamp)
LEFT JOIN (SELECT hour_timestamp, count(*) AS created FROM clean_orders GROUP BY ALL) USING (hour_timestamp)
