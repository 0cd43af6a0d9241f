SELECT *
FROM eta_posts
WHERE order_id IS NOT NULL AND current_context IS NOT NULL
  AND isfinite(distance) AND isfinite(original_eta) AND isfinite(weather_adaptive_eta)
