-- Users with clicks on a campaign's ads, none of them followed by a cart within 30 minutes.
SELECT tenant_id, campaign_id, user_id, count(*) AS clicks, max(ts) AS last_click_ts
FROM ({{clicks_converted}}) c WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL HAVING NOT bool_or(converted)
