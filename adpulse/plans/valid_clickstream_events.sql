-- Valid clickstream records: a JSON object with a text or integer userId and an
-- integer eventTime (epoch ms); eventType optional text. A payload that repeats a
-- field name is rejected.
SELECT seq, arrival_ts, user_id, event_type, ts
FROM (
    SELECT seq, arrival_ts,
           CASE WHEN json_valid(payload) THEN json_type(payload) END AS root,
           CASE WHEN json_valid(payload)
                THEN len(json_keys(payload)) = len(list_distinct(json_keys(payload))) END AS unique_keys,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.userId') END AS user_kind,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.eventTime') END AS time_kind,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.eventType') END AS type_kind,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.userId') END AS user_id,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.eventType') END AS event_type,
           CASE WHEN json_valid(payload) AND json_type(payload, '$.eventTime') IN ('BIGINT', 'UBIGINT')
                THEN epoch_ms(CAST(json_extract(payload, '$.eventTime') AS BIGINT)) END AS ts
    FROM log_records
    WHERE stream = 'clickstream'
) r
WHERE root = 'OBJECT' AND unique_keys
  AND user_kind IN ('VARCHAR', 'BIGINT', 'UBIGINT')
  AND time_kind IN ('BIGINT', 'UBIGINT')
  AND (type_kind IS NULL OR type_kind IN ('VARCHAR', 'NULL'))
