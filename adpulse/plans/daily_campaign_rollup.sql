-- Facts counted per tenant, campaign, UTC day and metric.
SELECT tenant_id, campaign_id, CAST(timezone('UTC', ts) AS DATE) AS metric_date, metric_type,
       count(*) AS value
FROM ({{campaign_fact_rows}}) f
GROUP BY ALL
