-- UTC dates of events ingested more than a day after their time.
SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS d
FROM ad_events WHERE ingested_at > ts + INTERVAL 1 DAY
