SELECT * FROM (
    SELECT msg_id, received_at,
    CASE WHEN json_type(doc, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.lat')::DOUBLE END AS lat,
    CASE WHEN json_type(doc, '$.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.lng')::DOUBLE END AS lng,
    CASE WHEN json_type(doc, '$.depth_cm') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.depth_cm')::DOUBLE END AS depth_cm
    FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(try(payload::JSON)) = 'OBJECT' THEN payload END AS doc
      FROM flood_messages)
)
WHERE lat BETWEEN 10.4 AND 11.2 AND lng BETWEEN 106.3 AND 107.1 AND depth_cm >= 0
