-- With no end date the range is hot: click_to_basket events summed from the hot table for every
-- campaign, days from 2026-05-30 minus 30 on.
WITH h AS (SELECT tenant_id, campaign_id, CAST(sum(value) AS BIGINT) AS value
           FROM ({{merged_increments}}) m
           WHERE metric_type = 'click_to_basket' AND metric_date >= DATE '2026-05-30' - 30
           GROUP BY ALL)
SELECT c.tenant_id, c.campaign_id, 'hot' AS tier, 'events' AS measure, coalesce(h.value, 0) AS value
FROM campaigns c LEFT JOIN h ON h.tenant_id = c.tenant_id AND h.campaign_id = c.campaign_id
