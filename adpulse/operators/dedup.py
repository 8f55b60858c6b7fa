"""Event identity: rows sharing an event_id are copies of one event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType


def drop_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per ``key`` when rows sharing the key are whole-row copies.

    Copies are equal in every column, so a hash-based ``distinct`` over the
    columns gives the same rows as deduplicating on the key, without the
    sort-based aggregate that picking a first value of text columns needs. It
    also needs no new exchange when the input is already hash-partitioned on a
    subset of its columns. Map columns cannot be hashed; then the key decides,
    and rows meet by their key first, so that they are sorted once and in small
    parts, not in whole file splits before the exchange too.
    """
    if any(isinstance(f.dataType, MapType) for f in df.schema.fields):
        return df.repartition(*key).dropDuplicates(key)
    return df.distinct()


def one_per_event(events: DataFrame, *cols: str, key: str = "event_id") -> DataFrame:
    """Keep one row per ``key`` with the given columns.

    The hash exchange covers the event id, so it spreads evenly however skewed
    campaigns or users are.
    """
    keep = [key] + [c for c in cols if c != key]
    return drop_copies(events.select(*keep), [key])
