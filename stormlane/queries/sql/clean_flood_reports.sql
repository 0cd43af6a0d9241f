SELECT *,
    0.7::DOUBLE * depth_cm + 0.3::DOUBLE * duration_min AS severity_score,
    date_trunc('hour', reported_at) AS hour_timestamp
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(reported_at,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
         THEN try_cast(CASE WHEN regexp_matches(reported_at[20:], '[Z+-]') THEN reported_at
                            ELSE reported_at || 'Z' END AS TIMESTAMPTZ)
              AT TIME ZONE 'UTC' END + INTERVAL 7 HOUR AS reported_at,
        CASE WHEN isfinite(depth_cm) THEN depth_cm END AS depth_cm,
        CASE WHEN isfinite(rainfall_trigger_mm) THEN rainfall_trigger_mm END AS rainfall_trigger_mm
    )
    FROM flood_reports
    WHERE lat BETWEEN 10.4 AND 11.2 AND lng BETWEEN 106.3 AND 107.1
        AND (verified OR report_source IN ('iot', 'station'))
)
