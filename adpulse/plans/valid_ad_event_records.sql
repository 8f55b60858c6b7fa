-- Valid ad-event records as typed events.
SELECT seq, arrival_ts,
       json_extract_string(payload, '$.tenant_id') AS tenant_id,
       json_extract_string(payload, '$.campaign_id') AS campaign_id,
       json_extract_string(payload, '$.user_id') AS user_id,
       json_extract_string(payload, '$.session_id') AS session_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       epoch_ms(CAST(json_extract(payload, '$.timestamp') AS BIGINT)) AS ts,
       json_extract_string(payload, '$.event_type') AS event_type,
       CAST(json_extract(payload, '$.context') AS MAP(VARCHAR, VARCHAR)) AS context
FROM ({{ad_event_record_fields}}) f
WHERE reason IS NULL
