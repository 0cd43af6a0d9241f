WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(observed_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
             THEN try_cast(observed_at AS TIMESTAMP) + INTERVAL 7 HOUR END AS observed_at,
        CASE WHEN isfinite(traffic_congestion_index) THEN traffic_congestion_index END AS traffic_congestion_index,
        CASE WHEN isfinite(avg_vehicle_speed_kmh) THEN avg_vehicle_speed_kmh END AS avg_vehicle_speed_kmh,
        CASE WHEN isfinite(freight_cost_index) THEN freight_cost_index END AS freight_cost_index
    )
    FROM market_hours
), levelled AS (
    SELECT *,
    CASE WHEN traffic_congestion_index < 2 THEN 'free_flow' WHEN traffic_congestion_index < 4 THEN 'normal'
         WHEN traffic_congestion_index < 6 THEN 'congested' WHEN traffic_congestion_index < 8 THEN 'heavy'
         ELSE 'gridlock' END AS congestion_level,
    CASE congestion_level WHEN 'gridlock' THEN 1.5 WHEN 'heavy' THEN 1.3 WHEN 'congested' THEN 1.1 ELSE 1.0 END AS jam,
    CASE WHEN rain_flag = 1 THEN 1.2 ELSE 1.0 END AS rain
    FROM typed
)
SELECT observed_at,
    date_trunc('hour', observed_at + INTERVAL 30 MINUTE) AS hour_timestamp,
    fuel_price_vnd_liter::DOUBLE AS fuel_price_vnd_liter,
    traffic_congestion_index,
    avg_vehicle_speed_kmh,
    delivery_fee_avg_vnd::DOUBLE AS delivery_fee_avg_vnd,
    freight_cost_index,
    rice_price_vnd_kg::DOUBLE AS rice_price_vnd_kg,
    veg_price_vnd_kg::DOUBLE AS veg_price_vnd_kg,
    active_delivery_vehicles::DOUBLE AS active_delivery_vehicles,
    rain_flag,
    road_incidents::DOUBLE AS road_incidents,
    congestion_level,
    round(0.02 * levelled.fuel_price_vnd_liter)::DOUBLE AS fuel_cost_per_km_vnd,
    round(0.4 * freight_cost_index::VARCHAR::DECIMAL(30, 18) + 0.4 * traffic_congestion_index::VARCHAR::DECIMAL(30, 18)
        + 0.2 * levelled.road_incidents, 2)::DOUBLE AS market_pressure_index,
    jam::DOUBLE AS congestion_fee_multiplier,
    rain::DOUBLE AS rain_fee_multiplier,
    round(levelled.delivery_fee_avg_vnd * jam * rain)::DOUBLE AS adjusted_delivery_fee_vnd
FROM levelled
