-- uses: final_features
WITH trips AS (
    SELECT prcp_mm, has_flood, delivery_fee_avg_vnd AS fee, actual_duration_min AS minutes,
        coalesce(prcp_mm > 5 OR has_flood = 1, false) AS adverse
    FROM final_features
    WHERE actual_duration_min > 0 AND delivery_fee_avg_vnd > 0
), tried AS (
    SELECT *, coalesce(prcp_mm > rain_threshold_mm OR (covers_flood AND has_flood = 1), false) AS boosted
    FROM (SELECT unnest([0, 2.5, 5, 7.5])::DOUBLE AS rain_threshold_mm),
        (SELECT unnest([true, false]) AS covers_flood),
        (SELECT unnest(range(10, 101, 10))::INT AS bonus_pct)
    LEFT JOIN trips ON true
), policies AS (
    SELECT rain_threshold_mm, covers_flood, bonus_pct, count(*) FILTER (boosted) AS boosted_orders,
        coalesce(sum(fee * bonus_pct) FILTER (boosted), 0) / 100 AS extra_cost_vnd,
        avg(fee * (1 + boosted::INT * bonus_pct / 100) / minutes) FILTER (adverse)
            / avg(fee / minutes) FILTER (NOT adverse) AS income_ratio
    FROM tried
    GROUP BY ALL
)
SELECT *, coalesce(income_ratio >= 0.9, false) AND 1 = row_number() OVER (
        PARTITION BY income_ratio >= 0.9 ORDER BY extra_cost_vnd, bonus_pct, rain_threshold_mm DESC, covers_flood
    ) AS is_best
FROM policies
