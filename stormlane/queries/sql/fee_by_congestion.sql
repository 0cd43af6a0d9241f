-- uses: market_fee_features
SELECT congestion_level, count(*) AS record_count, avg(delivery_fee_avg_vnd) AS avg_base_fee,
    avg(adjusted_delivery_fee_vnd) AS avg_adjusted_fee, avg(fuel_cost_per_km_vnd) AS avg_fuel_cost_km
FROM market_fee_features
GROUP BY ALL
