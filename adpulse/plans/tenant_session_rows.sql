-- Tenant sessions with their event count and duration (last - first, seconds).
WITH ev AS (
    SELECT * FROM ({{one_event_per_id}}) e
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
SELECT tenant_id, user_id, session_id, sid, min(ts) AS session_start, max(ts) AS last_ts,
       count(*) AS events, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM numbered GROUP BY tenant_id, user_id, session_id, sid
