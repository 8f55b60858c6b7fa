-- Hot rows with their place per campaign: newest day first, then metric name.
SELECT *, row_number() OVER (PARTITION BY tenant_id, campaign_id
                             ORDER BY metric_date DESC, metric_type) AS position
FROM ({{merged_increments}}) h
