-- Each click and whether a cart of its key followed within 30 minutes.
SELECT event_id AS click_event_id, tenant_id, campaign_id, ts AS click_ts, converted
FROM ({{clicks_converted}}) c
