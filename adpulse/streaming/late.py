"""Clickstream records that come behind the watermark, kept in a sink of their own.

A record is late when its time lies more than the watermark's delay before the
largest time among records that arrived strictly earlier. Batches hand that
largest time on, so it makes no difference where the log is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.time import duration_us
from adpulse.operators.lateness import watermark_lateness
from adpulse.operators.sessions import merge_pieces, session_pieces
from adpulse.streaming.control import run_to_end
from adpulse.streaming.sessions import decode_clickstream_stream
from adpulse.streaming.state import read_carried, write_batch, write_carried

COUNTS = ["records", "view_count", "click_count"]
PIECES = "user_id string, first_ts timestamp, last_ts timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)


def store_late_records(work: str, watermark: str = "10 seconds", gap: str = "30 minutes"):
    """foreachBatch writer: store pieces of sessions of the late records, and the times reached."""
    low = F.lower(F.col("event_type"))
    counts = {"records": F.count(F.lit(1)), "view_count": F.count_if(low == "view"),
              "click_count": F.count_if(low == "click")}

    def write(batch: DataFrame, batch_id: int) -> None:
        before = read_carried(batch.sparkSession, f"{work}/reached", batch_id, "ts timestamp, ingested_at timestamp")
        seen = batch.unionByName(before, allowMissingColumns=True).persist()
        late = watermark_lateness(seen, watermark).where("late AND user_id IS NOT NULL")
        write_batch(session_pieces(late, ["user_id"], counts, gap=gap), f"{work}/late", batch_id)
        # Records that arrived together do not count for each other, so the last arrival's are apart.
        last = seen.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
        reached = (seen.groupBy((F.unix_micros("ingested_at") == F.lit(last).cast("long")).alias("is_last"))
                   .agg(F.max("ts").alias("ts"), F.max("ingested_at").alias("ingested_at")))
        write_carried(reached.select("ts", "ingested_at"), f"{work}/reached", batch_id)
        seen.unpersist()
    return write


def read_late_sessions(spark: SparkSession, work: str, gap: str = "30 minutes") -> DataFrame:
    """Sessions of all late records read so far."""
    pieces = spark.read.schema(PIECES).parquet(f"{work}/late")
    end = F.timestamp_micros(F.unix_micros("last_ts") + F.lit(duration_us(gap)))
    return merge_pieces(pieces, ["user_id"], COUNTS, gap).select(
        "user_id", F.col("first_ts").alias("session_start"), end.alias("session_end"), *COUNTS)


def run_late_records(spark: SparkSession, log: DataFrame, work: str, gap: str = "30 minutes",
                     watermark: str = "10 seconds") -> DataFrame:
    """Collect the late records that the log holds now; the same ``work`` folder resumes a stopped run."""
    decoded = decode_clickstream_stream(log, "arrival_ts").where("reason IS NULL")
    events = decoded.select("user_id", "event_type", F.col("event_time").alias("ts"),
                            F.col("arrival_ts").alias("ingested_at"))
    run_to_end(events.writeStream.foreachBatch(store_late_records(work, watermark, gap))
               .option("checkpointLocation", f"{work}/checkpoints/late").trigger(availableNow=True).start())
    return read_late_sessions(spark, work, gap)
