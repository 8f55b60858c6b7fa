-- Users per campaign by how many impressions of it they saw.
WITH per_user AS (
    SELECT tenant_id, campaign_id, user_id, count(DISTINCT event_id) AS frequency
    FROM ad_events
    WHERE event_type = 'AD_IMPRESSION' AND campaign_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id, campaign_id, frequency, count(*) AS users FROM per_user GROUP BY ALL
