"""Structured Streaming jobs and sinks.

Every job writes through exactly-once file sinks or replay-safe ``foreachBatch``
writes, with one checkpoint folder per query, so a stopped job restarted on
the same folders neither loses nor repeats output.
"""
