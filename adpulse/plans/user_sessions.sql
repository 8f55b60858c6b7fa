-- Per-user sessions: a new session whenever an event is more than 30 minutes
-- after the user's previous event (in event-time order).
WITH ev AS ({{valid_clickstream_events}}),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= INTERVAL 30 MINUTE
                   THEN 0 ELSE 1 END AS opens
    FROM ev
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) FILTER (WHERE lower(event_type) = 'view') AS view_count,
       count(*) FILTER (WHERE lower(event_type) = 'click') AS click_count
FROM numbered
GROUP BY user_id, sid
