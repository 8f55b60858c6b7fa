"""Which rows come too late for an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.time import HOUR_US, duration_us, floor_div


def watermark_lateness(events: DataFrame, delay: str = "10 seconds",
                       bucket_us: int = HOUR_US) -> DataFrame:
    """Flag rows that a watermark of ``delay`` behind the largest event time seen would drop.

    The watermark at a row is the largest ``ts`` among rows ingested strictly
    earlier. Rows are first reduced to one per ingestion time. The running
    maximum over these is computed per ingestion-time bucket and carried across
    buckets through a per-bucket summary.
    """
    delay_us = duration_us(delay)
    ev = (events.where(F.col("ts").isNotNull())
          .withColumn("_i", F.unix_micros("ingested_at"))
          .withColumn("_t", F.unix_micros("ts"))
          .withColumn("_b", floor_div(F.col("_i"), bucket_us)))
    w = Window.partitionBy("_b").orderBy("_i").rangeBetween(Window.unboundedPreceding, -1)
    times = ev.groupBy("_b", "_i").agg(F.max("_t").alias("_tmax"))
    per_bucket = times.groupBy("_b").agg(F.max("_tmax").alias("_bmax"))
    carry = per_bucket.select("_b", F.max("_bmax").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    marks = (times.withColumn("_local", F.max("_tmax").over(w)).join(carry, "_b", "left")
             .select("_i", F.greatest("_local", "_carry").alias("_mark")))
    ev = ev.join(marks, "_i", "left")
    wm = F.col("_mark")
    return (ev.withColumn("late", F.coalesce(F.col("_t") < wm - F.lit(delay_us), F.lit(False)))
            .drop("_i", "_t", "_b", "_mark"))
