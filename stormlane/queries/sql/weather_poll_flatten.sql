WITH polls AS (
    SELECT poll_id, polled_at,
    CASE WHEN json_type(doc, '$.current_weather.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.current_weather.temperature')::DOUBLE END AS temperature,
    CASE WHEN json_type(doc, '$.current_weather.weathercode') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.current_weather.weathercode')::DOUBLE END AS code,
    list_position(doc ->> '$.hourly.time[*]', strftime(polled_at + INTERVAL 7 HOUR, '%Y-%m-%dT%H:00')) AS place,
    (doc -> '$.hourly.precipitation[*]')[place] AS amount,
    CASE WHEN place IS NULL THEN 0
         WHEN json_type(amount) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN amount::DOUBLE END AS rain
    FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(try(payload::JSON)) = 'OBJECT' THEN payload END AS doc
      FROM weather_polls)
    WHERE json_type(doc, '$.hourly.time') = 'ARRAY' AND json_type(doc, '$.hourly.precipitation') = 'ARRAY'
)
SELECT poll_id, polled_at AS observed_at, round((temperature)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS temp_c,
    round((rain)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS prcp_mm, try_cast(trunc(code) AS INT) AS coco_code
FROM polls
WHERE temperature IS NOT NULL AND code IS NOT NULL AND rain IS NOT NULL
