-- Ad-event log records with their payload field types, values and rejection reason.
WITH r AS (
    SELECT seq, stream, arrival_ts, payload,
           CASE WHEN json_valid(payload) THEN json_type(payload) END AS root,
           CASE WHEN json_valid(payload)
                THEN len(json_keys(payload)) = len(list_distinct(json_keys(payload))) END AS unique_keys,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.tenant_id') END AS k_tenant,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.user_id') END AS k_user,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.event_type') END AS k_type,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.timestamp') END AS k_time,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.campaign_id') END AS k_campaign,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.session_id') END AS k_session,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.product_id') END AS k_product,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.context') END AS k_context
    FROM log_records WHERE stream = 'ad-events'
)
SELECT *,
       CASE WHEN root IS DISTINCT FROM 'OBJECT' OR NOT unique_keys
                 OR coalesce(k_tenant, 'NULL') NOT IN ('VARCHAR', 'NULL')
                 OR coalesce(k_user, 'NULL') NOT IN ('VARCHAR', 'NULL')
                 OR coalesce(k_type, 'NULL') NOT IN ('VARCHAR', 'NULL')
                 OR coalesce(k_campaign, 'NULL') NOT IN ('VARCHAR', 'NULL')
                 OR coalesce(k_session, 'NULL') NOT IN ('VARCHAR', 'NULL')
                 OR coalesce(k_product, 'NULL') NOT IN ('VARCHAR', 'NULL')
                 OR coalesce(k_time, 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                 OR coalesce(k_context, 'NULL') NOT IN ('OBJECT', 'NULL') THEN 'malformed'
            WHEN coalesce(k_user, 'NULL') = 'NULL' THEN 'missing_user'
            WHEN coalesce(k_time, 'NULL') = 'NULL' THEN 'missing_time'
            WHEN coalesce(k_tenant, 'NULL') = 'NULL' THEN 'missing_tenant'
            WHEN coalesce(k_type, 'NULL') = 'NULL' THEN 'missing_type' END AS reason
FROM r
