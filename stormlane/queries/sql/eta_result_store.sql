-- uses: valid_posts
SELECT post_id, row_number() OVER (ORDER BY received_at DESC, post_id DESC) AS recency, received_at, order_id,
    distance AS distance_km,
    round((original_eta)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS original_eta_min,
    round((weather_adaptive_eta)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS adaptive_eta_min,
    round((weather_adaptive_eta - original_eta)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS eta_change_min,
    current_context
FROM valid_posts
