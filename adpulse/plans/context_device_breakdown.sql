-- Impressions and clicks per campaign and context device.
SELECT tenant_id, campaign_id, context['device'] AS device,
       count(*) FILTER (WHERE event_type = 'AD_IMPRESSION') AS impressions,
       count(*) FILTER (WHERE event_type = 'AD_CLICK') AS clicks
FROM ({{one_event_per_id}}) e
WHERE campaign_id IS NOT NULL AND event_type IN ('AD_IMPRESSION', 'AD_CLICK')
GROUP BY ALL
