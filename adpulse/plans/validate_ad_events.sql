-- One row per event: missing_time, then missing_user, else valid.
SELECT event_id, ts IS NOT NULL AND user_id IS NOT NULL AS valid,
       CASE WHEN ts IS NULL THEN 'missing_time' WHEN user_id IS NULL THEN 'missing_user' END AS reason
FROM ({{one_event_per_id}}) e
