-- uses: clean_flood_reports
WITH periods AS (
    SELECT nfc_normalize(lower(trim(district, ' '))) AS district, nfc_normalize(lower(trim(street, ' '))) AS street,
        reported_at, reported_at + to_minutes(greatest(duration_min, 0)) AS gone_at, depth_cm
    FROM clean_flood_reports
    WHERE depth_cm > 0 AND reported_at IS NOT NULL AND street IS NOT NULL AND district IS NOT NULL
), marked AS (
    SELECT *, coalesce(reported_at > max(gone_at) OVER (
        PARTITION BY district, street ORDER BY reported_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM periods
)
SELECT district, street, min(reported_at) AS started_at, max(gone_at) AS ended_at, count(*) AS report_count,
    max(depth_cm) AS max_depth_cm
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY district, street ORDER BY reported_at) AS episode FROM marked)
GROUP BY district, street, episode
