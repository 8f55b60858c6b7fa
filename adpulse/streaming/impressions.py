"""Attribution of ad clicks to earlier impressions on a live stream.

Each micro-batch is answered together with what the last one left: the events
that are newer than the watermark, and for every session that may still go on,
its end and the latest impression of each campaign. That is enough to give each
click its exact impression as long as no event comes behind the watermark.

A click is answered when it arrives and again while it is newer than the
watermark, since an earlier impression may follow it. More events only ever add
impressions before a click, so the latest one found is the best answer. The
reader keeps that one, which also makes repeated clicks and batches harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.events import AD_CLICK, AD_IMPRESSION
from adpulse.functions.time import duration_us
from adpulse.operators.lookups import latest_before
from adpulse.operators.sessions import gap_sessions
from adpulse.streaming.control import run_to_end
from adpulse.streaming.state import read_carried, write_batch, write_carried

SESSION_KEY = ["tenant_id", "user_id", "session_id"]
# ``at`` is when an event counts for its session: its own time or, for the impressions of a
# session that may go on, the time of the session's last event. The row without a tenant
# holds the largest event time so far.
CARRIED = ("event_id bigint, tenant_id string, user_id string, session_id string, campaign_id string, "
           "event_type string, ts timestamp, at timestamp")
# A task gets about this many events at most, however many a micro-batch holds.
TASK_EVENTS = 500_000
ANSWERS = ("click_event_id bigint, tenant_id string, campaign_id string, click_ts timestamp, "
           "impression_event_id bigint, impression_ts timestamp")


def _answered(events: DataFrame) -> DataFrame:
    """Clicks among events labelled with sessions, with the latest impression before each."""
    keys = [*SESSION_KEY, "session_seq", "campaign_id"]
    clicks = events.where(F.col("event_type") == AD_CLICK).select("event_id", *keys, "ts")
    value = F.struct("ts", (-F.col("event_id")).alias("neg_id"))
    found = latest_before(clicks, events.where(F.col("event_type") == AD_IMPRESSION), keys, value,
                          out="_imp", dedup_id="event_id")
    return found.select(F.col("event_id").alias("click_event_id"), "tenant_id", "campaign_id",
                        F.col("ts").alias("click_ts"), (-F.col("_imp.neg_id")).alias("impression_event_id"),
                        F.col("_imp.ts").alias("impression_ts"))


def _left_over(events: DataFrame, newest_us: int | None, watermark: str, gap: str) -> DataFrame:
    """What the next batch needs of events labelled with sessions."""
    newest = F.lit(newest_us).cast("long")
    mark = newest - F.lit(duration_us(watermark))
    events = events.withColumn("_old", F.unix_micros("at") <= mark)
    recent = events.where("NOT _old")
    latest = F.max(F.when(F.col("event_type") == AD_IMPRESSION, F.struct("ts", (-F.col("event_id")).alias("neg_id"))))
    by_campaign = (events.where("_old").groupBy(*SESSION_KEY, "session_seq", "campaign_id")
                   .agg(latest.alias("_imp"), F.max("at").alias("at")))
    ends = (by_campaign.groupBy(*SESSION_KEY, "session_seq").agg(F.max("at").alias("at"))
            .where(F.unix_micros("at") >= mark - F.lit(duration_us(gap))))
    kept = by_campaign.drop("at").where("_imp IS NOT NULL").join(ends, [*SESSION_KEY, "session_seq"])
    impressions = kept.select((-F.col("_imp.neg_id")).alias("event_id"), *SESSION_KEY, "campaign_id",
                              F.lit(AD_IMPRESSION).alias("event_type"), F.col("_imp.ts").alias("ts"), "at")
    clock = events.sparkSession.range(1).select(F.timestamp_micros(newest).alias("ts"))
    return (recent.drop("_old", "session_seq", "session_start").unionByName(impressions)
            .unionByName(ends.select(*SESSION_KEY, F.col("at").alias("ts"), "at"), allowMissingColumns=True)
            .unionByName(clock, allowMissingColumns=True))


def _spread(events: DataFrame) -> None:
    """Let the shuffles of a micro-batch grow with its events, so that the memory of a task does not.

    Streams plan without adaptive execution for the sake of their state. This one keeps
    none in Spark, so small partitions can be joined again. Only the stream's own session
    is changed.
    """
    conf = events.sparkSession.conf
    width = max(int(conf.get("spark.sql.shuffle.partitions")), events.count() // TASK_EVENTS + 1)
    conf.set("spark.sql.shuffle.partitions", str(width))
    conf.set("spark.sql.adaptive.enabled", "true")


def attribute_batches(work: str, watermark: str = "10 seconds", gap: str = "30 minutes"):
    """foreachBatch writer: answer the batch's clicks and leave what the next batch needs."""
    columns = ["event_id", *SESSION_KEY, "campaign_id", "event_type", "ts"]

    def write(batch: DataFrame, batch_id: int) -> None:
        carried = read_carried(batch.sparkSession, f"{work}/open", batch_id, CARRIED)
        batch = batch.where("ts IS NOT NULL").select(*columns).persist()
        in_session = F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
        events = (batch.where(in_session).withColumn("at", F.col("ts"))
                  .unionByName(carried.where("tenant_id IS NOT NULL")))
        _spread(events)
        labelled = gap_sessions(events, SESSION_KEY, ts="at", gap=gap, dedup=True).persist()
        alone = batch.where(~in_session & (F.col("event_type") == AD_CLICK)).select(
            F.col("event_id").alias("click_event_id"), "tenant_id", "campaign_id", F.col("ts").alias("click_ts"))
        write_batch(_answered(labelled).unionByName(alone, allowMissingColumns=True), f"{work}/answers", batch_id)
        newest = (batch.select("ts").union(carried.where("tenant_id IS NULL").select("ts"))
                  .agg(F.unix_micros(F.max("ts"))).first()[0])
        write_carried(_left_over(labelled, newest, watermark, gap), f"{work}/open", batch_id)
        labelled.unpersist()
        batch.unpersist()
    return write


def read_answers(spark: SparkSession, work: str) -> DataFrame:
    """Every click read so far, once, with the latest earlier impression found for it."""
    answers = spark.read.schema(ANSWERS).parquet(f"{work}/answers")
    best = F.max(F.struct("impression_ts", (-F.col("impression_event_id")).alias("neg_id"),
                          "tenant_id", "campaign_id", "click_ts"))
    return (answers.groupBy("click_event_id").agg(best.alias("b"))
            .select("click_event_id", "b.tenant_id", "b.campaign_id", "b.click_ts",
                    (-F.col("b.neg_id")).alias("impression_event_id")))


def run_impression_attribution(spark: SparkSession, events: DataFrame, work: str, gap: str = "30 minutes",
                               watermark: str = "10 seconds") -> DataFrame:
    """Attribute all clicks that the stream holds now; the same ``work`` folder resumes a stopped run."""
    run_to_end(events.writeStream.foreachBatch(attribute_batches(work, watermark, gap))
               .option("checkpointLocation", f"{work}/checkpoints/impressions").trigger(availableNow=True).start())
    return read_answers(spark, work)
