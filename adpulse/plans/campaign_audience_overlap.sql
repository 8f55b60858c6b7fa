-- Users who saw ads of both campaigns, for each pair of a tenant's campaigns that share any.
WITH seen AS (SELECT DISTINCT tenant_id, campaign_id, user_id FROM ad_events
              WHERE event_type = 'AD_IMPRESSION' AND campaign_id IS NOT NULL AND user_id IS NOT NULL),
sizes AS (SELECT tenant_id, campaign_id, count(*) AS users FROM seen GROUP BY ALL),
pairs AS (SELECT a.tenant_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
                 count(*) AS shared_users
          FROM seen a JOIN seen b ON b.tenant_id = a.tenant_id AND b.user_id = a.user_id
                                 AND a.campaign_id < b.campaign_id GROUP BY ALL)
SELECT p.tenant_id, campaign_a, campaign_b, a.users AS users_a, b.users AS users_b, shared_users,
       shared_users / (a.users + b.users - shared_users) AS overlap
FROM pairs p
JOIN sizes a ON a.tenant_id = p.tenant_id AND a.campaign_id = campaign_a
JOIN sizes b ON b.tenant_id = p.tenant_id AND b.campaign_id = campaign_b
