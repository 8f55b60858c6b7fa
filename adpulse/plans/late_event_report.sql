-- Rows whose time is over 10 s behind the largest time among rows ingested strictly earlier.
WITH w AS (
    SELECT ts, ingested_at,
           max(ts) OVER (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                         EXCLUDE GROUP) AS mark
    FROM ad_events WHERE ts IS NOT NULL
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE ts < mark - INTERVAL 10 SECOND) AS late_events,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1e6) FILTER (WHERE ts < mark - INTERVAL 10 SECOND)
           AS max_delay_seconds
FROM w GROUP BY ALL
