SELECT msg_id, received_at, file_name, doc,
    CASE WHEN json_type(doc, '$.order_id') = 'VARCHAR' THEN doc ->> '$.order_id' END AS order_id,
    CASE WHEN json_type(doc, '$.createdAt') = 'VARCHAR' THEN doc ->> '$.createdAt' END AS written,
    CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
         THEN try_cast(CASE WHEN regexp_matches(written[20:], '[Z+-]') THEN written
                            ELSE written || 'Z' END AS TIMESTAMPTZ)
              AT TIME ZONE 'UTC' END AS event_time,
    CASE WHEN json_type(doc, '$.distance_km') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.distance_km')::DOUBLE END AS distance_km,
    CASE WHEN json_type(doc, '$.traffic_congestion_index') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.traffic_congestion_index')::DOUBLE END AS traffic_congestion_index,
    CASE WHEN json_type(doc, '$.weight') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.weight')::DOUBLE END AS weight,
    CASE WHEN json_type(doc, '$.sender_lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.sender_lat')::DOUBLE END AS sender_lat,
    CASE WHEN json_type(doc, '$.sender_lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.sender_lng')::DOUBLE END AS sender_lng,
    CASE WHEN json_type(doc, '$.receiver_lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.receiver_lat')::DOUBLE END AS receiver_lat,
    CASE WHEN json_type(doc, '$.receiver_lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.receiver_lng')::DOUBLE END AS receiver_lng,
    CASE WHEN json_type(doc, '$.serviceType') = 'VARCHAR' THEN doc ->> '$.serviceType' END AS service_type
FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(try(payload::JSON)) = 'OBJECT' THEN payload END AS doc
      FROM order_messages)
