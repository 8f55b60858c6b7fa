-- Every ad event with its UTC day and two-digit UTC hour.
SELECT *, CAST(timezone('UTC', ts) AS DATE) AS dt, strftime(timezone('UTC', ts), '%H') AS hour
FROM ad_events
