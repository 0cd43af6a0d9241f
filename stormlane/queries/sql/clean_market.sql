SELECT *,
    CASE WHEN traffic_congestion_index < 2 THEN 'free_flow' WHEN traffic_congestion_index < 4 THEN 'normal'
         WHEN traffic_congestion_index < 6 THEN 'congested' WHEN traffic_congestion_index < 8 THEN 'heavy'
         ELSE 'gridlock' END AS congestion_level,
    date_trunc('hour', observed_at) AS hour_timestamp
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(observed_at,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
         THEN try_cast(CASE WHEN regexp_matches(observed_at[20:], '[Z+-]') THEN observed_at
                            ELSE observed_at || 'Z' END AS TIMESTAMPTZ)
              AT TIME ZONE 'UTC' END + INTERVAL 7 HOUR AS observed_at,
        CASE WHEN isfinite(traffic_congestion_index) THEN traffic_congestion_index END AS traffic_congestion_index,
        CASE WHEN isfinite(avg_vehicle_speed_kmh) THEN avg_vehicle_speed_kmh END AS avg_vehicle_speed_kmh,
        CASE WHEN isfinite(freight_cost_index) THEN freight_cost_index END AS freight_cost_index
    )
    FROM market_hours
)
