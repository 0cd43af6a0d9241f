-- uses: order_fields
SELECT msg_id,
    if(json_exists(doc, '$.order_id'), order_id, 'gen-' || msg_id) AS order_id,
    if(json_exists(doc, '$.createdAt'), event_time, received_at) AS created_at,
    if(json_exists(doc, '$.distance_km'), distance_km, 0) AS distance_km,
    if(json_exists(doc, '$.traffic_congestion_index'), traffic_congestion_index, 0) AS traffic_congestion_index,
    weight, sender_lat, sender_lng, receiver_lat, receiver_lng, service_type
FROM order_fields
WHERE starts_with(file_name, 'order_') AND ends_with(file_name, '.json') AND doc IS NOT NULL
