-- Clickstream log records with their payload field types and rejection reason.
WITH r AS (
    SELECT seq, stream, payload,
           CASE WHEN json_valid(payload) THEN json_type(payload) END AS root,
           CASE WHEN json_valid(payload)
                THEN len(json_keys(payload)) = len(list_distinct(json_keys(payload))) END AS unique_keys,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.userId') END AS k_user,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.eventTime') END AS k_time,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.eventType') END AS k_type
    FROM log_records WHERE stream = 'clickstream'
)
SELECT *,
       CASE WHEN root IS DISTINCT FROM 'OBJECT' OR NOT unique_keys
                 OR coalesce(k_user, 'NULL') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'NULL')
                 OR coalesce(k_time, 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                 OR coalesce(k_type, 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'malformed'
            WHEN coalesce(k_user, 'NULL') = 'NULL' THEN 'missing_user'
            WHEN coalesce(k_time, 'NULL') = 'NULL' THEN 'missing_time' END AS reason
FROM r
