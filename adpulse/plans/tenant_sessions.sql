-- Sessions per tenant, user and supplied session id, split at gaps over 30 minutes.
WITH ev AS (
    SELECT DISTINCT ON (event_id) event_id, tenant_id, user_id, session_id, ts, event_type
    FROM ad_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY tenant_id, user_id, session_id ORDER BY ts, event_id)
                        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM ev
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY tenant_id, user_id, session_id ORDER BY ts, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM marked
)
SELECT tenant_id, user_id, session_id, min(ts) AS session_start,
       max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'AD_IMPRESSION') AS impressions,
       count(*) FILTER (WHERE event_type = 'AD_CLICK') AS clicks
FROM numbered
GROUP BY tenant_id, user_id, session_id, sid
