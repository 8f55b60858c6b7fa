-- Clicks, converted clicks and their ratio per campaign and click day.
SELECT tenant_id, campaign_id, CAST(timezone('UTC', ts) AS DATE) AS click_date,
       count(*) AS clicks, count(*) FILTER (WHERE converted) AS converted_clicks,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM ({{clicks_converted}}) c
WHERE campaign_id IS NOT NULL
GROUP BY ALL
