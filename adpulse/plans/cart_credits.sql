-- Each valued cart credited to the latest click of its key in [cart - 30 min, cart);
-- ties on time go to the smallest click id.
WITH ev AS ({{one_event_per_id}}),
carts AS (SELECT * FROM ev WHERE event_type = 'ADD_TO_CART' AND basket_value_cents IS NOT NULL
          AND ts IS NOT NULL),
clicks AS (SELECT * FROM ev WHERE event_type = 'AD_CLICK' AND ts IS NOT NULL)
SELECT k.event_id AS cart_id, any_value(k.basket_value_cents) AS value_cents,
       arg_max(c.tenant_id, (epoch_us(c.ts), -c.event_id)) AS tenant_id,
       arg_max(c.campaign_id, (epoch_us(c.ts), -c.event_id)) AS campaign_id,
       max(c.ts) AS click_ts
FROM carts k JOIN clicks c
  ON c.tenant_id = k.tenant_id AND c.user_id = k.user_id AND c.session_id = k.session_id
 AND c.campaign_id = k.campaign_id AND c.ts < k.ts AND k.ts <= c.ts + INTERVAL 30 MINUTE
GROUP BY k.event_id
