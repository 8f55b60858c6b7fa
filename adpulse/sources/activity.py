"""The stored table of active days: which users acted on which campaign on which day.

It holds one row per tenant, campaign, metric, user and day, in a folder for each
day. Counting customers over any range then needs no raw events, and a new day,
or an old one that late events changed, is written without reading the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.metrics import user_activity

SCHEMA = "tenant_id string, campaign_id string, metric_type string, user_id string, day date"


def write_active_days(events: DataFrame, store: str, start=None, end=None, window: str = "30 minutes") -> None:
    """Add the active days from ``start`` to ``end`` to the table, replacing those days.

    Raw events are read for these days only, and for the carts that follow
    within ``window``. Without bounds, all days of the events are written.
    """
    (user_activity(events, start, end, window).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store))


def read_active_days(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(store)
