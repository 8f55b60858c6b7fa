-- The hot table: increments summed per cell, a replayed (batch, cell) counted once.
SELECT tenant_id, campaign_id, metric_date, metric_type, CAST(sum(value) AS BIGINT) AS value
FROM (SELECT DISTINCT batch_id, tenant_id, campaign_id, metric_date, metric_type, value
      FROM metric_increments) i
GROUP BY ALL
