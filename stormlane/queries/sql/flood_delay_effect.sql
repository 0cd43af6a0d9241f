-- uses: fast_orders
WITH trips AS (
    SELECT service_type, has_flood = 1 AS flooded, actual_duration_min AS minutes, is_late,
        avg(actual_duration_min) FILTER (has_flood = 0) OVER alike AS dry_minutes,
        avg(is_late) FILTER (has_flood = 0) OVER alike AS dry_late
    FROM fast_orders
    WHERE actual_duration_min > 0 AND actual_duration_min <= 1440 AND shipping_distance > 0
    WINDOW alike AS (PARTITION BY service_type, order_hour, rain_level, round(log2(shipping_distance)))
)
SELECT service_type, count(*) FILTER (flooded) AS flooded_orders,
    count(dry_minutes) FILTER (flooded) AS compared_orders,
    avg(minutes) FILTER (flooded) - avg(minutes) FILTER (NOT flooded) AS plain_extra_min,
    avg(is_late) FILTER (flooded) - avg(is_late) FILTER (NOT flooded) AS plain_extra_late_rate,
    avg(minutes - dry_minutes) FILTER (flooded) AS extra_min,
    avg(is_late - dry_late) FILTER (flooded) AS extra_late_rate
FROM trips
GROUP BY service_type
