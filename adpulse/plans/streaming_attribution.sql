-- Converted clicks, one row per click event.
SELECT event_id AS click_event_id, tenant_id, campaign_id, ts AS click_ts
FROM ({{clicks_converted}}) c WHERE converted
