-- Distinct users per campaign with an exact AD_CLICK.
SELECT tenant_id, campaign_id, 'users' AS measure, count(DISTINCT user_id) AS value
FROM ad_events
WHERE event_type = 'AD_CLICK' AND campaign_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
