-- Per campaign: converted clicks and seconds to the first qualifying cart.
WITH ev AS ({{one_event_per_id}}),
pairs AS (
    SELECT c.event_id, c.tenant_id, c.campaign_id, c.ts, min(k.ts) AS first_cart
    FROM ev c JOIN ad_events k
      ON k.event_type = 'ADD_TO_CART' AND k.tenant_id = c.tenant_id AND k.user_id = c.user_id
     AND k.session_id = c.session_id AND k.campaign_id = c.campaign_id
     AND k.ts > c.ts AND k.ts <= c.ts + INTERVAL 30 MINUTE
    WHERE c.event_type = 'AD_CLICK' AND c.ts IS NOT NULL
    GROUP BY c.event_id, c.tenant_id, c.campaign_id, c.ts
)
SELECT tenant_id, campaign_id, count(*) AS converted_clicks,
       avg((epoch_us(first_cart) - epoch_us(ts)) / 1e6) AS avg_delay_seconds,
       max((epoch_us(first_cart) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM pairs GROUP BY ALL
