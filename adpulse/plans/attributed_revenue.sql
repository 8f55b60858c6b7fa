-- Credited carts and revenue per campaign and day of the credited click.
SELECT tenant_id, campaign_id, CAST(timezone('UTC', click_ts) AS DATE) AS click_date,
       count(*) AS carts, CAST(sum(value_cents) AS BIGINT) AS revenue_cents
FROM ({{cart_credits}}) c
GROUP BY ALL
