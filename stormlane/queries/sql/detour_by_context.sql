-- uses: segmented_orders
SELECT spatial_segment AS context_segment, count(*) AS order_count,
    sum(shipping_distance) / sum(straight_m) AS overall_detour, median(shipping_distance / straight_m) AS median_detour,
    sum((shipping_distance - straight_m) / 1000) AS excess_km,
    sum((shipping_distance - straight_m) / 1000 * 0.02 * fuel_price_vnd_liter) AS excess_fuel_vnd
FROM (
    SELECT *, 2 * 6371000 * asin(sqrt(pow(sin(radians(receiver_lat - sender_lat) / 2), 2)
        + cos(radians(sender_lat)) * cos(radians(receiver_lat)) * pow(sin(radians(receiver_lng - sender_lng) / 2), 2)))
        AS straight_m
    FROM segmented_orders
    WHERE sender_lat BETWEEN 10.4 AND 11.2 AND sender_lng BETWEEN 106.3 AND 107.1
      AND receiver_lat BETWEEN 10.4 AND 11.2 AND receiver_lng BETWEEN 106.3 AND 107.1
)
WHERE shipping_distance > 0 AND straight_m > 0
GROUP BY ALL
