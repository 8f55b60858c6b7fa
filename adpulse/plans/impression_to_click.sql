-- Each click with the latest strictly earlier impression of the same key (smallest id on ties).
WITH ev AS ({{one_event_per_id}}),
clicks AS (SELECT * FROM ev WHERE event_type = 'AD_CLICK' AND ts IS NOT NULL),
imps AS (SELECT * FROM ev WHERE event_type = 'AD_IMPRESSION' AND ts IS NOT NULL),
cand AS (
    SELECT c.event_id AS click_event_id, i.event_id AS imp_id, i.ts AS imp_ts
    FROM clicks c JOIN imps i
      ON i.tenant_id = c.tenant_id AND i.user_id = c.user_id AND i.session_id = c.session_id
     AND i.campaign_id = c.campaign_id AND i.ts < c.ts
),
best AS (
    SELECT click_event_id, arg_max(imp_id, (epoch_us(imp_ts), -imp_id)) AS impression_event_id,
           max(imp_ts) AS impression_ts
    FROM cand GROUP BY click_event_id
)
SELECT c.event_id AS click_event_id, c.tenant_id, c.campaign_id, c.ts AS click_ts,
       b.impression_event_id, b.impression_ts
FROM clicks c LEFT JOIN best b ON b.click_event_id = c.event_id
