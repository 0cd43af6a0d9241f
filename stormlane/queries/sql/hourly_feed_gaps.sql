-- uses: weather_versions, market_versions, clean_orders
WITH known AS (
    SELECT 'weather' AS feed, hour_timestamp, versions FROM weather_versions
    UNION SELECT 'market', hour_timestamp, versions FROM market_versions
), every_hour AS (
    SELECT feed, unnest(generate_series(min(hour_timestamp), max(hour_timestamp), INTERVAL 1 HOUR)) AS hour_timestamp
    FROM known
    GROUP BY feed
), problems AS (
    SELECT feed, hour_timestamp, orders, CASE WHEN versions IS NULL THEN 'missing' ELSE 'conflict' END AS problem
    FROM every_hour
    LEFT JOIN known USING (feed, hour_timestamp)
    LEFT JOIN (SELECT hour_timestamp, count(*) AS orders FROM clean_orders GROUP BY ALL) USING (hour_timestamp)
    WHERE versions IS DISTINCT FROM 1
), runs AS (
    SELECT *, hour_timestamp - to_hours(row_number() OVER (PARTITION BY feed, problem ORDER BY hour_timestamp)) AS run
    FROM problems
)
SELECT feed, min(hour_timestamp) AS first_hour, problem, max(hour_timestamp) AS last_hour, count(*) AS hour_count,
    coalesce(sum(orders), 0)::BIGINT AS order_count
FROM runs
GROUP BY feed, problem, run
