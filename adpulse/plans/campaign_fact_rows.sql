-- Campaign facts: impressions, clicks and converted clicks of events with a campaign and a time.
SELECT event_id, 'impressions' AS metric_type, tenant_id, campaign_id, user_id, session_id, ts
FROM ({{one_event_per_id}}) e
WHERE event_type = 'AD_IMPRESSION' AND campaign_id IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT event_id, 'clicks', tenant_id, campaign_id, user_id, session_id, ts
FROM ({{clicks_converted}}) c WHERE campaign_id IS NOT NULL
UNION ALL
SELECT event_id, 'click_to_basket', tenant_id, campaign_id, user_id, session_id, ts
FROM ({{clicks_converted}}) c WHERE campaign_id IS NOT NULL AND converted
