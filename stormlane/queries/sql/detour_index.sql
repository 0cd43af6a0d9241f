-- uses: clean_orders
SELECT order_id, created_at, shipping_distance,
    CASE WHEN sender_lat BETWEEN 10.4 AND 11.2 AND sender_lng BETWEEN 106.3 AND 107.1
          AND receiver_lat BETWEEN 10.4 AND 11.2 AND receiver_lng BETWEEN 106.3 AND 107.1
    THEN 2 * 6371000 * asin(sqrt(pow(sin(radians(receiver_lat - sender_lat) / 2), 2)
        + cos(radians(sender_lat)) * cos(radians(receiver_lat)) * pow(sin(radians(receiver_lng - sender_lng) / 2), 2)))
    END AS straight_m,
    CASE WHEN shipping_distance > 0 AND straight_m > 0 THEN shipping_distance / straight_m END AS detour_index,
    CASE WHEN shipping_distance > 0 AND straight_m > 0 THEN shipping_distance - straight_m END AS excess_m
FROM clean_orders
