-- uses: valid_posts
SELECT order_id, post_id, received_at, current_context, weather_adaptive_eta AS adaptive_eta_min,
    first_value(weather_adaptive_eta) OVER (PARTITION BY order_id ORDER BY received_at, post_id) AS first_eta_min,
    count(*) OVER (PARTITION BY order_id) AS post_count
FROM valid_posts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, post_id DESC) = 1
