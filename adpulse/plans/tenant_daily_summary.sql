-- Per tenant and day: events by exact type, other types, distinct users and sessions.
SELECT tenant_id, CAST(timezone('UTC', ts) AS DATE) AS event_date,
       count(*) FILTER (WHERE event_type = 'AD_IMPRESSION') AS impressions,
       count(*) FILTER (WHERE event_type = 'AD_CLICK') AS clicks,
       count(*) FILTER (WHERE event_type = 'PRODUCT_VIEW') AS product_views,
       count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS carts,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN
                        ('AD_IMPRESSION', 'AD_CLICK', 'PRODUCT_VIEW', 'ADD_TO_CART')) AS other_events,
       count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, session_id)) FILTER (WHERE user_id IS NOT NULL AND session_id IS NOT NULL)
           AS sessions
FROM ({{one_event_per_id}}) e
WHERE ts IS NOT NULL
GROUP BY ALL
