-- uses: fast_orders
WITH cells AS (
    SELECT floor(100 * receiver_lat)::INT AS lat_cell, floor(100 * receiver_lng)::INT AS lng_cell, has_flood,
        count(*) AS order_count, sum(is_late)::BIGINT AS late_count, avg(is_late) AS late_rate
    FROM fast_orders
    WHERE receiver_lat BETWEEN 10.4 AND 11.2 AND receiver_lng BETWEEN 106.3 AND 107.1
    GROUP BY ALL
)
SELECT c.*, sum(n.late_count) / sum(n.order_count) AS area_late_rate
FROM cells c
JOIN cells n ON n.has_flood = c.has_flood AND abs(n.lat_cell - c.lat_cell) <= 1 AND abs(n.lng_cell - c.lng_cell) <= 1
GROUP BY ALL
