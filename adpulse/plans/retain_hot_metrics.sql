-- Hot rows dated on or after 2026-05-30 minus 30 days.
SELECT * FROM ({{merged_increments}}) h WHERE metric_date >= DATE '2026-05-30' - 30
