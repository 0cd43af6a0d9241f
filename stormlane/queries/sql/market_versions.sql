-- uses: clean_market
SELECT *, count(*) OVER (PARTITION BY hour_timestamp) AS versions
FROM (SELECT DISTINCT * FROM clean_market WHERE hour_timestamp IS NOT NULL)
