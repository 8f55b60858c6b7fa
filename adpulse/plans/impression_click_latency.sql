-- Per campaign: clicks, clicks with an earlier impression, and impression-to-click seconds.
WITH a AS ({{impression_to_click}})
SELECT tenant_id, campaign_id, count(*) AS clicks, count(impression_event_id) AS attributed_clicks,
       avg((epoch_us(click_ts) - epoch_us(impression_ts)) / 1e6) AS avg_latency_seconds,
       max((epoch_us(click_ts) - epoch_us(impression_ts)) / 1e6) AS max_latency_seconds
FROM a GROUP BY ALL
