-- Stored rows and valid ad-event log records together, duplicates kept.
SELECT 'table' AS origin, event_id, CAST(NULL AS BIGINT) AS seq, tenant_id, campaign_id, user_id,
       session_id, product_id, ts, event_type, feed
FROM ad_events
UNION ALL
SELECT 'log', NULL, seq, tenant_id, campaign_id, user_id, session_id, product_id, ts, event_type, NULL
FROM ({{valid_ad_event_records}}) v
