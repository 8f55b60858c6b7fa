-- Impression and click rows counted per campaign and UTC day, every delivery included.
SELECT tenant_id, campaign_id, CAST(timezone('UTC', ts) AS DATE) AS metric_date,
       CASE event_type WHEN 'AD_IMPRESSION' THEN 'impressions' ELSE 'clicks' END AS metric_type,
       count(*) AS value
FROM ad_events
WHERE campaign_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('AD_IMPRESSION', 'AD_CLICK')
GROUP BY ALL
