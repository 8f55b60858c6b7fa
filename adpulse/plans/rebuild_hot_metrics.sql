-- Hot table with the late-event days recomputed from raw events.
SELECT * FROM ({{merged_increments}}) h
WHERE metric_date NOT IN (SELECT d FROM ({{late_event_dates}}) l)
UNION ALL
SELECT * FROM ({{daily_campaign_rollup}}) r
WHERE metric_date IN (SELECT d FROM ({{late_event_dates}}) l)
