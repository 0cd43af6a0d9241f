-- uses: parse_order_messages, hourly_context
SELECT msg_id, order_id, hour_timestamp, prcp_mm, delivery_fee_avg_vnd, coalesce(has_flood, 0) AS has_flood,
    coalesce(flood_avg_severity, 0) AS flood_avg_severity,
    CASE WHEN prcp_mm > 5 AND has_flood = 1 THEN 'CRITICAL_Rain_Flood' WHEN prcp_mm > 5 THEN 'HIGH_Rain_Only'
         WHEN has_flood = 1 THEN 'STRESS_Flood_Only' ELSE 'NORMAL' END AS risk_segment
FROM (SELECT *, date_trunc('hour', event_time + INTERVAL 7 HOUR) AS hour_timestamp FROM parse_order_messages)
LEFT JOIN hourly_context USING (hour_timestamp)
WHERE status IN ('ok', 'late')
