-- uses: order_nearest_weather_stream, market_versions
WITH orders_with_fee AS (
    SELECT o.order_id, m.delivery_fee_avg_vnd AS fee,
        CASE WHEN coalesce(f.traffic_congestion_index, 0) < 4 THEN 1.0 WHEN f.traffic_congestion_index < 6 THEN 1.1
             WHEN f.traffic_congestion_index < 8 THEN 1.3 ELSE 1.5 END AS jam,
        if(prcp_mm > 5, 1.5, 1.0) AS rain
    FROM order_nearest_weather_stream o
    JOIN first_messages f USING (order_id)
    LEFT JOIN (SELECT * FROM market_versions WHERE versions = 1) m
        ON m.hour_timestamp = date_trunc('hour', order_time + INTERVAL 7 HOUR)
)
SELECT order_id, fee AS base_fee_vnd, jam::DOUBLE AS congestion_multiplier, rain::DOUBLE AS weather_multiplier,
    round(fee * jam * rain)::BIGINT AS price_vnd
FROM orders_with_fee
