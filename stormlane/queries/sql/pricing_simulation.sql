-- uses: income_analysis
SELECT context_segment, income_per_min_raw AS old_income_min,
    income_per_min_raw * CASE context_segment WHEN 'rain_flood' THEN 1.5 WHEN 'rain_only' THEN 1.3 ELSE 1 END
        AS new_income_min
FROM income_analysis
