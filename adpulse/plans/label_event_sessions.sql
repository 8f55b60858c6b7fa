-- Every event (with user and time) labelled with its inactivity session within tenant and user.
WITH ev AS (
    SELECT * FROM ({{one_event_per_id}}) e WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY tenant_id, user_id ORDER BY ts, event_id)
                        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM ev
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY tenant_id, user_id ORDER BY ts, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM marked
)
SELECT event_id, tenant_id, user_id,
       min(ts) OVER (PARTITION BY tenant_id, user_id, sid) AS gap_session_start,
       sid AS gap_session_seq
FROM numbered
