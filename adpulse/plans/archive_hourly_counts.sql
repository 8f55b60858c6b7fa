-- Rows and distinct users per tenant, day, hour and event type of the archive.
SELECT tenant_id, dt, hour, event_type, count(*) AS rows, count(DISTINCT user_id) AS users
FROM ({{archive_rows}}) a GROUP BY ALL
