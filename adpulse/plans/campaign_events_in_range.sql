-- Clicks of the campaign with the most clicks, dated 2026-04-01 to 2026-04-30 (UTC).
WITH top AS (
    SELECT tenant_id, campaign_id FROM ad_events
    WHERE event_type = 'AD_CLICK' AND campaign_id IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, tenant_id, campaign_id LIMIT 1
)
SELECT DISTINCT e.event_id, e.user_id, e.session_id, e.ts
FROM ad_events e JOIN top t ON e.tenant_id = t.tenant_id AND e.campaign_id = t.campaign_id
WHERE e.event_type = 'AD_CLICK'
  AND CAST(timezone('UTC', e.ts) AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
