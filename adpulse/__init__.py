"""adpulse: clickstream and ad-campaign analytics on Spark DataFrames.

The package decodes and validates shopper events from a log, groups them into
sessions, attributes clicks to impressions and add-to-cart events to clicks,
maintains per-tenant daily campaign counts (the "hot" table) next to a
partitioned raw archive (the "cold" store), and answers click, impression and
click-to-basket questions over any date range.

Layout:
    functions/  column expressions (time, JSON typing, event labels, hashing)
    sources/    table readers, log decoding and publishing, the raw archive
    operators/  DataFrame -> DataFrame building blocks (dedup, sessions,
                attribution, metrics, request handling, ranking)
    plans/      ready-to-run jobs, each taking (spark, data_dir)
    streaming/  Structured Streaming jobs and sinks
"""

__version__ = "0.1.0"
