-- Every log record with validity, reason and typed fields (null when rejected).
SELECT seq, stream, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.userId') END AS user_id,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.eventType') END AS event_type,
       CASE WHEN reason IS NULL THEN epoch_ms(CAST(json_extract(payload, '$.eventTime') AS BIGINT)) END
           AS event_time,
       NULL AS tenant_id, NULL AS campaign_id, NULL AS session_id, NULL AS product_id
FROM ({{clickstream_record_fields}}) c
UNION ALL
SELECT seq, stream, reason IS NULL, reason,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.user_id') END,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.event_type') END,
       CASE WHEN reason IS NULL THEN epoch_ms(CAST(json_extract(payload, '$.timestamp') AS BIGINT)) END,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.tenant_id') END,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.campaign_id') END,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.session_id') END,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.product_id') END
FROM ({{ad_event_record_fields}}) a
