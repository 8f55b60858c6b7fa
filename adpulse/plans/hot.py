"""Hot table jobs: merging increments, retention, rebuilds, lookups and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.time import utc_date
from adpulse.operators.facts import campaign_facts, rollup_facts
from adpulse.operators.metrics import (CELL, as_date, date_in_range, hot_metric,
                                       merge_increments, retain, ts_in_dates)
from adpulse.plans._common import AS_OF, WINDOW, table
from adpulse.session import work_path
from adpulse.sources.hot_table import read_hot_table, upsert_increments, write_snapshot


def hot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot table computed straight from the increments (no store)."""
    return merge_increments(table(spark, data_dir, "metric_increments"))


def upsert_hot_metrics(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Apply every batch of increments to a stored hot table and read it back."""
    store = store or work_path(spark, "hot-store")
    upsert_increments(table(spark, data_dir, "metric_increments"), store)
    return read_hot_table(spark, store)


def retain_hot_metrics(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 30,
                       store: str | None = None) -> DataFrame:
    """Keep only the last ``days`` days of the stored hot table (as a new snapshot)."""
    store = store or work_path(spark, "hot-store")
    upsert_increments(table(spark, data_dir, "metric_increments"), store)
    write_snapshot(spark, store, lambda hot: retain(hot, as_of, days))
    return read_hot_table(spark, store)


def late_dates(events: DataFrame, lateness: str = "1 day") -> DataFrame:
    """UTC dates of events ingested more than ``lateness`` after their time."""
    late = events.where(F.col("ingested_at") > F.col("ts") + F.expr(f"INTERVAL {lateness}"))
    return late.select(utc_date("ts").alias("metric_date")).distinct()


def rebuilt_table(hot: DataFrame, events: DataFrame, dates: DataFrame,
                  window: str = WINDOW) -> DataFrame:
    """``hot`` with the rows of ``dates`` replaced by counts recomputed from ``events``."""
    keep = hot.join(dates, "metric_date", "left_anti")
    fresh = rollup_facts(campaign_facts(events, window), "day").join(dates, "metric_date", "left_semi")
    return keep.select(*CELL, "value").unionByName(fresh.select(*CELL, "value"))


def rebuild_hot_metrics(spark: SparkSession, data_dir: str, dates: list | None = None,
                        window: str = WINDOW, store: str | None = None) -> DataFrame:
    """Recompute chosen days from raw events and supersede them in the stored hot table.

    By default the days are those holding events that arrived more than one
    day late, which the live counts missed.
    """
    events = table(spark, data_dir, "ad_events")
    if dates is None:
        day_df = late_dates(events)
    else:
        days = [as_date(d) for d in dates]
        day_df = spark.createDataFrame([(d,) for d in days], "metric_date date")
        if days:
            events = events.where(ts_in_dates(F.col("ts"), min(days), max(days), after=window))
    store = store or work_path(spark, "hot-store")
    upsert_increments(table(spark, data_dir, "metric_increments"), store)
    write_snapshot(spark, store, lambda hot: rebuilt_table(hot, events, day_df, window))
    return read_hot_table(spark, store)


def campaign_time_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Each campaign's daily metric values, newest day first, then by metric name."""
    hot = hot_table(spark, data_dir).where(date_in_range(F.col("metric_date"), start, end))
    w = Window.partitionBy("tenant_id", "campaign_id").orderBy(
        F.col("metric_date").desc(), F.col("metric_type").asc())
    return hot.withColumn("position", F.row_number().over(w).cast("long"))


def _hot(metric_type: str):
    def job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
        return hot_metric(hot_table(spark, data_dir), metric_type, start, end)
    job.__name__ = f"hot_{metric_type}"
    job.__doc__ = f"Sum of the hot table's daily {metric_type} per campaign over an optional range."
    return job


hot_clicks = _hot("clicks")
hot_impressions = _hot("impressions")
hot_click_to_basket = _hot("click_to_basket")


def hot_cold_reconciliation(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Hot daily counts next to counts recomputed from raw events, with their difference."""
    hot = hot_table(spark, data_dir).withColumnRenamed("value", "hot_value")
    arch = (rollup_facts(campaign_facts(table(spark, data_dir, "ad_events"), window), "day")
            .withColumnRenamed("value", "archive_value"))
    both = hot.join(arch, CELL, "full_outer")
    return (both.select(*CELL, F.coalesce("hot_value", F.lit(0)).cast("long").alias("hot_value"),
                        F.coalesce("archive_value", F.lit(0)).cast("long").alias("archive_value"))
            .withColumn("difference", F.col("hot_value") - F.col("archive_value")))


def hybrid_range_metric(spark: SparkSession, data_dir: str, start=None, end=None,
                        as_of: str = AS_OF, days: int = 30, window: str = WINDOW) -> DataFrame:
    """Event counts over any range: archive days before the hot cutoff, hot days from it on."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    last = cutoff - dt.timedelta(days=1)
    last = last if end is None else min(last, as_date(end))
    events = table(spark, data_dir, "ad_events").where(ts_in_dates(F.col("ts"), start, last, after=window))
    facts = rollup_facts(campaign_facts(events, window), "day")
    old = facts.where((F.col("metric_date") < F.lit(cutoff))
                      & date_in_range(F.col("metric_date"), start, end))
    new = hot_table(spark, data_dir).where((F.col("metric_date") >= F.lit(cutoff))
                                           & date_in_range(F.col("metric_date"), start, end))
    both = old.select(*CELL, "value").unionByName(new.select(*CELL, "value"))
    return (both.groupBy("tenant_id", "campaign_id", "metric_type")
            .agg(F.sum("value").cast("long").alias("value")).where(F.col("value") != 0))
