-- Who acted on which campaign on which UTC day, by metric.
SELECT tenant_id, campaign_id, 'impressions' AS metric_type, user_id,
       CAST(timezone('UTC', ts) AS DATE) AS d
FROM ad_events WHERE event_type = 'AD_IMPRESSION' AND user_id IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT tenant_id, campaign_id, 'clicks', user_id, CAST(timezone('UTC', ts) AS DATE)
FROM ad_events WHERE event_type = 'AD_CLICK' AND user_id IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT tenant_id, campaign_id, 'click_to_basket', user_id, CAST(timezone('UTC', ts) AS DATE)
FROM ({{clicks_converted}}) c WHERE converted AND user_id IS NOT NULL
