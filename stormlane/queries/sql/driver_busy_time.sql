-- uses: final_features
WITH trips AS (
    SELECT shipper, order_id, created_at, max(delivered_at) AS ended_at, max(coalesce(delivery_fee_avg_vnd, 0)) AS fee
    FROM final_features
    WHERE order_id IS NOT NULL AND shipper IS NOT NULL AND actual_duration_min > 0 AND actual_duration_min <= 1440
    GROUP BY ALL
), marked AS (
    SELECT *, coalesce(created_at > max(ended_at) OVER (
        PARTITION BY shipper ORDER BY created_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM trips
), stints AS (
    SELECT shipper, min(created_at)::DATE AS work_date, epoch(max(ended_at) - min(created_at)) / 60 AS minutes,
        count(*) AS trips, sum(epoch(ended_at - created_at) / 60) AS trip_minutes, sum(fee) AS fees
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY shipper ORDER BY created_at) AS stint FROM marked)
    GROUP BY shipper, stint
)
SELECT shipper, work_date, count(*) AS stint_count, sum(minutes) AS busy_min, sum(trips)::BIGINT AS trip_count,
    sum(trip_minutes) AS trip_min, sum(fees)::BIGINT AS income_vnd, trip_min / busy_min AS orders_at_once,
    income_vnd / busy_min AS income_per_busy_min
FROM stints
GROUP BY shipper, work_date
