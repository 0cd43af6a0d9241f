-- uses: final_features
SELECT order_id, created_at, shipper,
    round(delivery_fee_avg_vnd * if(rain_flag = 1, 1.2, 1.0) * CASE WHEN traffic_congestion_index < 4 THEN 1.0
        WHEN traffic_congestion_index < 6 THEN 1.1 WHEN traffic_congestion_index < 8 THEN 1.3 ELSE 1.5 END)::DOUBLE
        AS adjusted_fee_vnd,
    round(0.02 * fuel_price_vnd_liter)::DOUBLE * km AS fuel_cost_vnd,
    adjusted_fee_vnd - fuel_cost_vnd AS net_income_vnd,
    net_income_vnd / km AS income_per_km,
    CASE WHEN actual_duration_min > 0 THEN net_income_vnd / actual_duration_min END AS income_per_min
FROM (SELECT *, CASE WHEN shipping_distance > 0 THEN shipping_distance / 1000 END AS km FROM final_features)
