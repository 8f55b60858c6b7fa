-- Hot click_to_basket summed per campaign over all dates.
SELECT tenant_id, campaign_id, 'events' AS measure, CAST(sum(value) AS BIGINT) AS value
FROM ({{merged_increments}}) h WHERE metric_type = 'click_to_basket'
GROUP BY ALL
