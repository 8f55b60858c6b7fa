-- Each tenant's top ten campaigns by clicks per day.
WITH counts AS (
    SELECT tenant_id, CAST(timezone('UTC', ts) AS DATE) AS click_date, campaign_id,
           count(DISTINCT event_id) AS clicks
    FROM ad_events
    WHERE event_type = 'AD_CLICK' AND campaign_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id, click_date, CAST(rank AS INTEGER) AS rank, campaign_id, clicks
FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, click_date
                                   ORDER BY clicks DESC, campaign_id) AS rank FROM counts)
WHERE rank <= 10
