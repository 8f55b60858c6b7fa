-- Archive facts before 2026-05-30 minus 30 days plus hot values from then on.
WITH parts AS (
    SELECT tenant_id, campaign_id, metric_type, value FROM ({{daily_campaign_rollup}}) a
    WHERE metric_date < DATE '2026-05-30' - 30
    UNION ALL
    SELECT tenant_id, campaign_id, metric_type, value FROM ({{merged_increments}}) h
    WHERE metric_date >= DATE '2026-05-30' - 30
)
SELECT tenant_id, campaign_id, metric_type, CAST(sum(value) AS BIGINT) AS value
FROM parts GROUP BY ALL HAVING sum(value) <> 0
