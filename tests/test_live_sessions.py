"""Sessions on a live stream close when the wall clock reaches their deadline."""

import time

from pyspark.sql import functions as F
from adpulse.session import work_path
from adpulse.streaming.live import OUTPUT_SCHEMA, live_sessions, wait_until_closed

SCHEMA = "seq long, user_id string, event_type string, event_us long"


def test_two_sessions_of_one_user(spark):
    """The records are made up; the last one is still open when the stream stops and closes after a restart."""
    folder, work = work_path(spark, "live-log"), work_path(spark, "live-out")
    start, sibling = time.time_ns() // 1000, spark.newSession()
    sibling.conf.set("spark.sql.shuffle.partitions", "2")

    def run(*rows, wait=30.0):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        q = (live_sessions(sibling.readStream.schema(SCHEMA).parquet(folder), gap="4 seconds").writeStream
             .option("checkpointLocation", f"{work}/state").format("parquet").start(f"{work}/live"))
        try:
            return wait_until_closed(q, wait)
        finally:
            q.stop()

    assert run((2, "u", "Click", start + 1000), (1, "u", "VIEW", start), (3, "v", None, start - 10**10))
    later = time.time_ns() // 1000 + 20_000_000
    assert not run((4, "u", "view", later), wait=0.0)
    assert run((5, "u", " view", later - 15_000_000))
    found = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{work}/live").select(
        "user_id", F.unix_micros("session_start"), F.unix_micros("session_end"), "view_count", "click_count")
    assert sorted(map(tuple, found.collect())) == [
        ("u", start, start + 1000 + 4_000_000, 1, 1), ("u", later, later - 15_000_000 + 4_000_000, 1, 0),
        ("v", start - 10**10, start - 10**10 + 4_000_000, 0, 0)]
