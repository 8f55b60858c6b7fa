-- Requests with strictly parsed ISO dates, the first validation error and today's UTC date.
WITH p AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
           CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e,
           CAST(timezone('UTC', received_at) AS DATE) AS today
    FROM metric_requests
)
SELECT *,
       CASE WHEN tenant_id IS NULL THEN 'missing_tenant'
            WHEN trim(campaign_id, ' ') = '' THEN 'blank_campaign'
            WHEN metric NOT IN ('clicks', 'impressions', 'clickToBasket') THEN 'unknown_metric'
            WHEN (start_date IS NOT NULL AND s IS NULL) OR (end_date IS NOT NULL AND e IS NULL)
                THEN 'bad_date'
            WHEN s > e THEN 'start_after_end' END AS error
FROM p
