-- Distinct users per campaign with a click converted by a cart within 30 minutes.
SELECT tenant_id, campaign_id, 'users' AS measure, count(DISTINCT user_id) AS value
FROM ({{clicks_converted}}) c
WHERE converted AND campaign_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
