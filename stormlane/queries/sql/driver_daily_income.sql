-- uses: final_features
WITH trips AS (
    SELECT DISTINCT order_id, shipper, created_at, coalesce(delivery_fee_avg_vnd, 0) AS fee,
        is_heavy_rain = 1 OR has_flood = 1 AS adverse
    FROM final_features
    WHERE order_id IS NOT NULL AND shipper IS NOT NULL AND actual_duration_min > 0
), days AS (
    SELECT shipper, created_at::DATE AS work_date, count(*) AS trip_count, sum(fee)::BIGINT AS income_vnd,
        count(*) FILTER (adverse) AS adverse_trips, coalesce(sum(fee) FILTER (adverse), 0)::BIGINT AS adverse_income_vnd
    FROM trips
    GROUP BY ALL
)
SELECT *, (sum(income_vnd) OVER (
        PARTITION BY shipper ORDER BY work_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
    ))::BIGINT AS income_7d_vnd
FROM days
