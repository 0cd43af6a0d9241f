SELECT 'nominal_severity' AS dimension, nominal_severity AS label, count(*) AS point_count FROM flood_points GROUP BY 2
UNION ALL
SELECT 'district', district, count(*) FROM flood_points GROUP BY 2
UNION ALL
SELECT 'total', 'all', count(*) FROM flood_points
