-- Every ad click with a time, flagged when an add-to-cart of the same tenant, user,
-- session and campaign follows within (click, click + 30 minutes].
SELECT c.event_id, c.tenant_id, c.campaign_id, c.user_id, c.session_id, c.ts,
       EXISTS (SELECT 1 FROM ad_events k
               WHERE k.event_type = 'ADD_TO_CART' AND k.tenant_id = c.tenant_id
                 AND k.user_id = c.user_id AND k.session_id = c.session_id
                 AND k.campaign_id = c.campaign_id
                 AND k.ts > c.ts AND k.ts <= c.ts + INTERVAL 30 MINUTE) AS converted
FROM ({{one_event_per_id}}) c
WHERE c.event_type = 'AD_CLICK' AND c.ts IS NOT NULL
