SELECT observed_at + INTERVAL 7 HOUR AS observed_at,
    date_trunc('hour', observed_at + INTERVAL 7 HOUR) AS hour_timestamp,
    CASE WHEN isfinite(air_temp) THEN air_temp END AS temp_c,
    rhum AS rhum_pct,
    CASE WHEN isfinite(prcp) THEN prcp ELSE 0 END AS prcp_mm,
    wdir AS wdir_deg,
    CASE WHEN isfinite(wspd) THEN wspd END AS wspd_kmh,
    cldc AS cldc_pct,
    CASE WHEN isfinite(pres) THEN pres END AS pres_hpa,
    coco AS coco_code,
    -- The labels of the station's condition codes 1 to 27.
    CASE WHEN coco BETWEEN 1 AND 27 THEN [
        'Clear', 'Fair', 'Cloudy', 'Overcast', 'Foggy', 'Freezing Fog', 'Light Rain', 'Rain', 'Heavy Rain',
        'Freezing Rain', 'Heavy Freezing Rain', 'Sleet', 'Heavy Sleet', 'Light Snowfall', 'Snowfall',
        'Heavy Snowfall', 'Rain Shower', 'Heavy Rain Shower', 'Sleet Shower', 'Heavy Sleet Shower', 'Snow Shower',
        'Heavy Snow Shower', 'Lightning', 'Hail', 'Thunderstorm', 'Heavy Thunderstorm', 'Storm'
    ][coco] ELSE 'Unknown' END AS condition_label,
    CASE WHEN (isfinite(prcp) AND prcp > 5) OR coco IN (7, 8, 9, 17, 18) THEN 1 ELSE 0 END AS is_heavy_rain
FROM weather_hours
