-- Distinct customers per request: users with the metric's action on a day in range.
WITH r AS (
    SELECT *, CASE metric WHEN 'clickToBasket' THEN 'click_to_basket' ELSE metric END AS metric_type
    FROM ({{parsed_requests}}) x
),
acts AS ({{user_actions}}),
found AS (
    SELECT r.request_id, count(DISTINCT a.user_id) AS customers
    FROM r JOIN acts a
      ON a.tenant_id = r.tenant_id AND a.campaign_id = r.campaign_id AND a.metric_type = r.metric_type
     AND (r.s IS NULL OR a.d >= r.s) AND (r.e IS NULL OR a.d <= r.e)
    WHERE r.error IS NULL
    GROUP BY r.request_id
)
SELECT r.request_id, CASE WHEN r.error IS NULL THEN coalesce(f.customers, 0) END AS customers, r.error
FROM r LEFT JOIN found f USING (request_id)
