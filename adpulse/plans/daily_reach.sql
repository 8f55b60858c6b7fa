-- Distinct users impressed, clicking and converting per campaign and day.
WITH ev AS (SELECT * FROM ad_events
            WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL),
acts AS (
    SELECT tenant_id, campaign_id, CAST(timezone('UTC', ts) AS DATE) AS d, event_type AS kind, user_id
    FROM ev WHERE event_type IN ('AD_IMPRESSION', 'AD_CLICK')
    UNION ALL
    SELECT tenant_id, campaign_id, CAST(timezone('UTC', ts) AS DATE), 'CONVERTED', user_id
    FROM ({{clicks_converted}}) c WHERE converted AND campaign_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT tenant_id, campaign_id, d AS reach_date,
       count(DISTINCT user_id) FILTER (WHERE kind = 'AD_IMPRESSION') AS impressed_users,
       count(DISTINCT user_id) FILTER (WHERE kind = 'AD_CLICK') AS clicking_users,
       count(DISTINCT user_id) FILTER (WHERE kind = 'CONVERTED') AS converting_users
FROM acts GROUP BY ALL
