-- Each click with the latest strictly earlier impression of its campaign in its inactivity session.
WITH ev AS ({{one_event_per_id}}),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY tenant_id, user_id, session_id ORDER BY ts, event_id)
                        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM ev WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY tenant_id, user_id, session_id ORDER BY ts, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM marked
),
best AS (
    SELECT c.event_id AS click_event_id, arg_max(i.event_id, (epoch_us(i.ts), -i.event_id)) AS impression_event_id
    FROM numbered c JOIN numbered i
      ON i.tenant_id = c.tenant_id AND i.user_id = c.user_id AND i.session_id = c.session_id AND i.sid = c.sid
     AND i.campaign_id = c.campaign_id AND i.ts < c.ts
    WHERE c.event_type = 'AD_CLICK' AND i.event_type = 'AD_IMPRESSION'
    GROUP BY c.event_id
)
SELECT c.event_id AS click_event_id, c.tenant_id, c.campaign_id, c.ts AS click_ts, b.impression_event_id
FROM ev c LEFT JOIN best b ON b.click_event_id = c.event_id
WHERE c.event_type = 'AD_CLICK' AND c.ts IS NOT NULL
