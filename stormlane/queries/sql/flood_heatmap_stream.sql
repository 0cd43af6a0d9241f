-- uses: water_levels
SELECT time_bucket(INTERVAL 10 MINUTE, received_at + INTERVAL 7 HOUR) AS window_start,
    floor(100 * lat)::INT AS lat_cell, floor(100 * lng)::INT AS lng_cell, count(*) AS reading_count,
    max(depth_cm) AS max_depth_cm, avg(depth_cm) AS avg_depth_cm,
    last(depth_cm ORDER BY received_at, msg_id) AS latest_depth_cm, max(depth_cm) > 20 AS impassable
FROM water_levels
GROUP BY ALL
