-- Shard = first 32 bits of MD5 over the length-prefixed tenant and the campaign (or a null
-- marker), modulo 4.
SELECT event_id, tenant_id, campaign_id, ts,
       CAST(('0x' || substr(md5(CAST(length(tenant_id) AS VARCHAR) || ':' || tenant_id || '|'
                                || coalesce('v' || campaign_id, 'n')), 1, 8))::BIGINT % 4 AS INTEGER)
           AS shard
FROM ad_events
