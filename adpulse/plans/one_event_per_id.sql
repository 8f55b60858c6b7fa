-- Ad events with copies removed: rows sharing an event_id are one event.
SELECT * FROM ad_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
