-- uses: fast_orders
WITH incomes AS (
    SELECT service_type, risk_segment, count(*) AS order_count,
        avg(delivery_fee_avg_vnd / actual_duration_min) AS base_income_per_min,
        avg(delivery_fee_avg_vnd * if(prcp_mm > 5, 1.5, 1) / actual_duration_min) AS policy_income_per_min
    FROM fast_orders
    WHERE actual_duration_min > 0 AND delivery_fee_avg_vnd IS NOT NULL
    GROUP BY ALL
), floors AS (
    SELECT service_type, 0.9 * base_income_per_min AS lowest FROM incomes WHERE risk_segment = 'NORMAL'
)
SELECT incomes.*, lowest AS floor_income_per_min, policy_income_per_min >= lowest AS meets_floor,
    CASE WHEN base_income_per_min > 0 AND lowest IS NOT NULL THEN greatest(1, lowest / base_income_per_min) END
        AS needed_multiplier
FROM incomes
LEFT JOIN floors USING (service_type)
