-- Clickstream records that arrived after 2026-04-15 00:00 UTC.
SELECT seq, partition_key, arrival_ts, payload FROM log_records
WHERE stream = 'clickstream' AND arrival_ts > TIMESTAMPTZ '2026-04-15 00:00:00+00'
