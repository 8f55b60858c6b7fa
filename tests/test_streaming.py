"""Streaming behaviour: late data under a watermark and restarts from checkpoints."""

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F
from adpulse.schemas import AD_EVENTS, LOG_RECORDS
from adpulse.session import work_path
from adpulse.streaming.impressions import run_impression_attribution

BASE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _log_batch(spark, folder, batch, rows):
    recs = []
    for seq, user, minute in rows:
        ms = int((BASE + dt.timedelta(minutes=minute)).timestamp() * 1000)
        payload = json.dumps({"userId": user, "eventType": "view", "eventTime": ms})
        recs.append((seq, "clickstream", user, BASE, payload))
    (spark.createDataFrame(recs, LOG_RECORDS).coalesce(1).write.mode("append")
     .parquet(f"{folder}/batch={batch}"))


def _in_batches(spark, rows, order, cuts):
    """A stream that reads ``rows`` in ``order``, cut into files at the given shares of them."""
    folder = work_path(spark, "cut-table")
    n = rows.count()
    placed = rows.withColumn("_n", F.row_number().over(Window.orderBy(*order)))
    edges = [0, *[int(n * c) for c in cuts], n]
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        (placed.where((F.col("_n") > low) & (F.col("_n") <= high)).drop("_n").coalesce(1)
         .write.parquet(f"{folder}/part={k}"))
        yield (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part=*"))


def test_sessions_that_go_on_over_several_batches(spark):
    """The events are made up: an impression counts for clicks hours later as long as the session goes on."""
    def event(event_id, minute, kind, campaign="c", session="s"):
        at = BASE + dt.timedelta(minutes=minute)
        return (event_id, "t", campaign, "u", session, None, at, kind, None, "web", at, None)

    batches = [[event(1, 0, "AD_IMPRESSION"), event(2, 20, "PRODUCT_VIEW", None)],
               [event(3, 45, "PRODUCT_VIEW", "d"), event(4, 45.1, "AD_IMPRESSION", "d")],
               [event(5, 70, "AD_CLICK"), event(6, 70, "AD_CLICK", "d"), event(7, 70.1, "AD_CLICK", "e")],
               [event(8, 70.05, "AD_IMPRESSION", "e"), event(5, 70, "AD_CLICK"), event(9, 70, "AD_CLICK", "c", None)],
               [event(10, 200, "AD_CLICK"), event(11, 69, "AD_CLICK")]]
    folder, work = work_path(spark, "long-session"), work_path(spark, "long-answers")
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, AD_EVENTS).coalesce(1).write.parquet(f"{folder}/part={k}")
        found = run_impression_attribution(
            spark, spark.readStream.schema(AD_EVENTS).parquet(f"{folder}/part=*"), work)
    assert {r.click_event_id: r.impression_event_id for r in found.collect()} == {
        5: 1, 6: 4, 7: 8, 9: None, 10: None, 11: 1}
