-- Attributed revenue against summed spend for every campaign.
WITH rev AS (SELECT tenant_id, campaign_id, CAST(sum(value_cents) AS BIGINT) AS revenue
             FROM ({{cart_credits}}) c GROUP BY ALL),
sp AS (SELECT tenant_id, campaign_id, CAST(sum(spend_cents) AS BIGINT) AS spend_cents
       FROM ad_spend GROUP BY ALL)
SELECT c.tenant_id, c.campaign_id, coalesce(r.revenue, 0) AS revenue_cents, s.spend_cents,
       CASE WHEN s.spend_cents IS NULL OR s.spend_cents = 0 THEN NULL
            ELSE coalesce(r.revenue, 0) / s.spend_cents END AS roas
FROM campaigns c
LEFT JOIN rev r ON r.tenant_id = c.tenant_id AND r.campaign_id = c.campaign_id
LEFT JOIN sp s ON s.tenant_id = c.tenant_id AND s.campaign_id = c.campaign_id
