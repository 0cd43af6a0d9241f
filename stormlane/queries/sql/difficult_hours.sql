-- uses: final_features
WITH sums AS (
    SELECT order_dow, order_hour, count(*) AS order_count, sum(delivery_fee_avg_vnd)::DOUBLE AS fee,
        sum(shipping_distance / 1000) AS km, sum(actual_duration_min) AS minutes, avg(has_flood) AS flooded_share
    FROM final_features
    WHERE actual_duration_min > 0 AND actual_duration_min <= 1440 AND shipping_distance > 0
      AND delivery_fee_avg_vnd IS NOT NULL
    GROUP BY ALL
)
SELECT order_dow, order_hour, order_count, fee / km AS income_per_km, fee / minutes AS income_per_min,
    minutes / km AS minutes_per_km, flooded_share,
    minutes / km > sum(minutes) OVER () / sum(km) OVER () AND fee / minutes < sum(fee) OVER () / sum(minutes) OVER ()
        AS is_black_spot
FROM sums
