-- Clicks converted by a cart of the same campaign inside the same inactivity session.
WITH lab AS ({{label_event_sessions}}),
ev AS (SELECT e.*, l.gap_session_seq FROM ({{one_event_per_id}}) e JOIN lab l USING (event_id))
SELECT c.event_id AS click_event_id, c.tenant_id, c.campaign_id,
       EXISTS (SELECT 1 FROM ev k
               WHERE k.event_type = 'ADD_TO_CART' AND k.tenant_id = c.tenant_id
                 AND k.user_id = c.user_id AND k.gap_session_seq = c.gap_session_seq
                 AND k.campaign_id = c.campaign_id AND k.ts > c.ts
                 AND k.ts <= c.ts + INTERVAL 30 MINUTE) AS converted
FROM ev c WHERE c.event_type = 'AD_CLICK'
