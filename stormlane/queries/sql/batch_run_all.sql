-- uses: flood_hourly_by_place, delay_analysis, compound_risk, late_hotspots, pricing_simulation
-- uses: route_analysis, flood_duration_correlation
SELECT 'clean_weather' AS dataset, count(*) AS row_count FROM clean_weather
UNION ALL SELECT 'clean_orders', count(*) FROM clean_orders
UNION ALL SELECT 'clean_flood_reports', count(*) FROM clean_flood_reports
UNION ALL SELECT 'flood_hourly_by_place', count(*) FROM flood_hourly_by_place
UNION ALL SELECT 'clean_market', count(*) FROM clean_market
UNION ALL SELECT 'final_features', count(*) FROM final_features
UNION ALL SELECT 'delay_analysis', count(*) FROM delay_analysis
UNION ALL SELECT 'compound_risk', count(*) FROM compound_risk
UNION ALL SELECT 'late_hotspots', count(*) FROM late_hotspots
UNION ALL SELECT 'income_analysis', count(*) FROM income_analysis
UNION ALL SELECT 'pricing_simulation', count(*) FROM pricing_simulation
UNION ALL SELECT 'route_analysis', count(*) FROM route_analysis
UNION ALL SELECT 'flood_duration_correlation', count(*) FROM flood_duration_correlation
