-- Sessions (tenant, user, session id) per start day reaching each stage.
WITH s AS (
    SELECT tenant_id, user_id, session_id, min(ts) AS first_ts,
           bool_or(event_type = 'AD_IMPRESSION') AS imp,
           bool_or(event_type = 'AD_CLICK') AS clk,
           bool_or(event_type = 'ADD_TO_CART') AS cart,
           min(ts) FILTER (WHERE event_type = 'AD_CLICK') AS first_click,
           max(ts) FILTER (WHERE event_type = 'ADD_TO_CART') AS last_cart
    FROM ad_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id, CAST(timezone('UTC', first_ts) AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE imp) AS with_impression, count(*) FILTER (WHERE clk) AS with_click,
       count(*) FILTER (WHERE cart) AS with_cart,
       count(*) FILTER (WHERE first_click < last_cart) AS with_click_then_cart
FROM s GROUP BY ALL
