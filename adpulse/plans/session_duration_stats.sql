-- Tenant sessions per tenant and start day: count, events and durations.
SELECT tenant_id, CAST(timezone('UTC', session_start) AS DATE) AS session_date, count(*) AS sessions,
       sum(events) AS events, avg(duration_seconds) AS avg_duration_seconds,
       max(duration_seconds) AS max_duration_seconds,
       count(*) FILTER (WHERE events = 1) AS single_event_sessions
FROM ({{tenant_session_rows}}) s
GROUP BY ALL
