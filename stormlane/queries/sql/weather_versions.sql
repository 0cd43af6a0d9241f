-- uses: clean_weather
SELECT *, count(*) OVER (PARTITION BY hour_timestamp) AS versions
FROM (SELECT DISTINCT * FROM clean_weather WHERE hour_timestamp IS NOT NULL)
