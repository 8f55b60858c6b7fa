-- Users per tenant by the number of distinct campaigns whose ads they clicked.
WITH per_user AS (
    SELECT tenant_id, user_id, count(DISTINCT campaign_id) AS campaigns
    FROM ad_events
    WHERE event_type = 'AD_CLICK' AND campaign_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id, campaigns, count(*) AS users FROM per_user GROUP BY ALL
