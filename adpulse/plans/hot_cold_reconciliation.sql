-- Hot daily values beside values recomputed from raw events.
SELECT coalesce(h.tenant_id, a.tenant_id) AS tenant_id,
       coalesce(h.campaign_id, a.campaign_id) AS campaign_id,
       coalesce(h.metric_date, a.metric_date) AS metric_date,
       coalesce(h.metric_type, a.metric_type) AS metric_type,
       coalesce(h.value, 0) AS hot_value, coalesce(a.value, 0) AS archive_value,
       coalesce(h.value, 0) - coalesce(a.value, 0) AS difference
FROM ({{merged_increments}}) h
FULL OUTER JOIN ({{daily_campaign_rollup}}) a
  ON a.tenant_id = h.tenant_id AND a.campaign_id = h.campaign_id
 AND a.metric_date = h.metric_date AND a.metric_type = h.metric_type
