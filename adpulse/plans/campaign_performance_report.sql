-- Impressions, reach, clicks, baskets, revenue and spend of every campaign over all time.
WITH ev AS ({{one_event_per_id}}),
shown AS (SELECT tenant_id, campaign_id, count(*) AS impressions, count(DISTINCT user_id) AS reached_users
          FROM ev WHERE event_type = 'AD_IMPRESSION' AND ts IS NOT NULL GROUP BY ALL),
clicked AS (SELECT tenant_id, campaign_id, count(*) AS clicks, count(*) FILTER (WHERE converted) AS baskets
            FROM ({{clicks_converted}}) c GROUP BY ALL),
earned AS (SELECT tenant_id, campaign_id, sum(basket_value_cents) AS revenue_cents FROM ev k
           WHERE event_type = 'ADD_TO_CART' AND EXISTS (
               SELECT 1 FROM ad_events c
               WHERE c.event_type = 'AD_CLICK' AND c.tenant_id = k.tenant_id AND c.user_id = k.user_id
                 AND c.session_id = k.session_id AND c.campaign_id = k.campaign_id
                 AND c.ts < k.ts AND k.ts <= c.ts + INTERVAL 30 MINUTE)
           GROUP BY ALL),
spent AS (SELECT tenant_id, campaign_id, sum(spend_cents) AS spend_cents FROM ad_spend GROUP BY ALL)
SELECT tenant_id, campaign_id, campaign_name, channel, coalesce(impressions, 0) AS impressions,
       coalesce(reached_users, 0) AS reached_users, coalesce(clicks, 0) AS clicks,
       coalesce(baskets, 0) AS baskets, CAST(coalesce(revenue_cents, 0) AS BIGINT) AS revenue_cents,
       CAST(spend_cents AS BIGINT) AS spend_cents,
       coalesce(clicks, 0) / nullif(impressions, 0) AS click_through_rate,
       CAST(spend_cents AS DOUBLE) / nullif(clicks, 0) AS cost_per_click_cents
FROM campaigns
LEFT JOIN shown USING (tenant_id, campaign_id)
LEFT JOIN clicked USING (tenant_id, campaign_id)
LEFT JOIN earned USING (tenant_id, campaign_id)
LEFT JOIN spent USING (tenant_id, campaign_id)
