-- Per stream, the twenty keys with the most records and their share of the stream.
WITH c AS (SELECT stream, partition_key, count(*) AS records FROM log_records GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY stream ORDER BY records DESC, partition_key) AS rank,
             records / sum(records) OVER (PARTITION BY stream) AS share FROM c)
SELECT stream, CAST(rank AS INTEGER) AS rank, partition_key, records, share FROM r WHERE rank <= 20
