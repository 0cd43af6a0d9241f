-- uses: valid_posts
WITH last_posts AS (
    SELECT * FROM valid_posts
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, post_id DESC) = 1
), durations AS (
    SELECT order_id, max(round((floor(epoch(delivered_at)) - floor(epoch(created_at))) / 60, 2)) AS actual
    FROM deliveries
    GROUP BY ALL
)
SELECT current_context, count(*) AS order_count,
    avg(abs(original_eta - actual)) AS original_mae, avg(abs(weather_adaptive_eta - actual)) AS adaptive_mae,
    sqrt(avg(pow(original_eta - actual, 2))) AS original_rmse,
    sqrt(avg(pow(weather_adaptive_eta - actual, 2))) AS adaptive_rmse,
    count(*) FILTER (actual > original_eta) AS original_missed,
    count(*) FILTER (actual > weather_adaptive_eta) AS adaptive_missed
FROM last_posts
JOIN durations USING (order_id)
WHERE actual > 0 AND actual <= 1440
GROUP BY ALL
