-- Sessions of the records over 10 s behind the largest event time among earlier arrivals.
WITH w AS (
    SELECT *, max(ts) OVER (ORDER BY arrival_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                            EXCLUDE GROUP) AS mark
    FROM ({{valid_clickstream_events}}) e
),
late AS (SELECT * FROM w WHERE ts < mark - INTERVAL 10 SECOND),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= INTERVAL 30 MINUTE
                   THEN 0 ELSE 1 END AS opens
    FROM late
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS records,
       count(*) FILTER (WHERE lower(event_type) = 'view') AS view_count,
       count(*) FILTER (WHERE lower(event_type) = 'click') AS click_count
FROM numbered
GROUP BY user_id, sid
