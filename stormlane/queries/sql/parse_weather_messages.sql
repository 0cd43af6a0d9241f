WITH fields AS (
    SELECT msg_id, received_at, doc,
    CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN doc ->> '$.timestamp' END AS written,
    CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
         THEN try_cast(CASE WHEN regexp_matches(written[20:], '[Z+-]') THEN written
                            ELSE written || 'Z' END AS TIMESTAMPTZ)
              AT TIME ZONE 'UTC' END AS event_time,
    CASE WHEN json_type(doc, '$.prcp_mm') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.prcp_mm')::DOUBLE END AS prcp_mm,
    CASE WHEN json_type(doc, '$.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.temp')::DOUBLE END AS temp_c,
    CASE WHEN json_type(doc, '$.wspd_kmh') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.wspd_kmh')::DOUBLE END AS wspd_kmh,
    CASE WHEN json_type(doc, '$.coco_code') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(doc ->> '$.coco_code' AS INT) END AS coco_code,
    CASE WHEN json_type(doc, '$.condition_label') = 'VARCHAR' THEN doc ->> '$.condition_label' END AS condition_label
    FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(try(payload::JSON)) = 'OBJECT' THEN payload END AS doc
      FROM weather_messages)
)
SELECT msg_id, received_at,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN event_time IS NULL THEN 'no_time'
         WHEN received_at > event_time + INTERVAL 10 MINUTE THEN 'late' WHEN received_at < event_time THEN 'early'
         ELSE 'ok' END AS status,
    * EXCLUDE (msg_id, received_at, doc, written)
FROM fields
