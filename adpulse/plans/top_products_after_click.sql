-- Per tenant, the ten products most often carted within 30 minutes after a click of the same key.
WITH ev AS ({{one_event_per_id}}),
hits AS (
    SELECT k.tenant_id, k.product_id, k.event_id
    FROM ev k
    WHERE k.event_type = 'ADD_TO_CART' AND k.product_id IS NOT NULL AND k.ts IS NOT NULL
      AND EXISTS (SELECT 1 FROM ad_events c
                  WHERE c.event_type = 'AD_CLICK' AND c.tenant_id = k.tenant_id
                    AND c.user_id = k.user_id AND c.session_id = k.session_id
                    AND c.campaign_id = k.campaign_id AND c.ts < k.ts
                    AND k.ts <= c.ts + INTERVAL 30 MINUTE)
),
counts AS (SELECT tenant_id, product_id, count(*) AS carts FROM hits GROUP BY ALL)
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, product_id, carts
FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY carts DESC, product_id) AS rank
      FROM counts)
WHERE rank <= 10
