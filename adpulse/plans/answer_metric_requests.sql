-- One answer per request: hot event sums or cold distinct users, by the end-date rule.
WITH r AS (
    SELECT *, CASE metric WHEN 'clickToBasket' THEN 'click_to_basket' ELSE metric END AS metric_type
    FROM ({{routed_requests}}) x
),
hot AS (
    SELECT r.request_id, CAST(sum(h.value) AS BIGINT) AS value
    FROM r JOIN ({{merged_increments}}) h
      ON h.tenant_id = r.tenant_id AND h.campaign_id = r.campaign_id AND h.metric_type = r.metric_type
     AND h.metric_date >= r.today - 30 AND (r.s IS NULL OR h.metric_date >= r.s)
     AND (r.e IS NULL OR h.metric_date <= r.e)
    WHERE r.tier_end_date = 'hot'
    GROUP BY r.request_id
),
acts AS ({{user_actions}}),
cold AS (
    SELECT r.request_id, count(DISTINCT a.user_id) AS value
    FROM r JOIN acts a
      ON a.tenant_id = r.tenant_id AND a.campaign_id = r.campaign_id AND a.metric_type = r.metric_type
     AND (r.s IS NULL OR a.d >= r.s) AND (r.e IS NULL OR a.d <= r.e)
    WHERE r.tier_end_date = 'cold'
    GROUP BY r.request_id
)
SELECT r.request_id, r.tier_end_date AS tier,
       CASE r.tier_end_date WHEN 'hot' THEN 'events' WHEN 'cold' THEN 'users' END AS measure,
       CASE WHEN r.error IS NOT NULL THEN NULL
            WHEN r.tier_end_date = 'hot' THEN coalesce(hot.value, 0)
            ELSE coalesce(cold.value, 0) END AS value,
       r.error
FROM r LEFT JOIN hot USING (request_id) LEFT JOIN cold USING (request_id)
