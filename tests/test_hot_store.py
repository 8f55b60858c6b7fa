"""The stored hot table takes batches in any order; cold answers see carts as late as the window allows."""

import datetime as dt

from adpulse.operators.metrics import cold_metric
from adpulse.plans.hot import rebuild_hot_metrics, retain_hot_metrics
from adpulse.schemas import AD_EVENTS
from adpulse.session import work_path

DAY = dt.date(2026, 5, 1)


def _tables(spark, folder, batches=1000):
    """Tables with one click increment for each batch, on two days, and one late click event."""
    (spark.range(batches).selectExpr(
        "id AS batch_id", "now() AS emitted_at", "'t' AS tenant_id", "'c' AS campaign_id",
        "date_add(DATE'2026-04-30', CAST(id % 2 AS INT)) AS metric_date", "'clicks' AS metric_type", "1L AS value")
     .write.parquet(f"{folder}/metric_increments.parquet"))
    late = dt.datetime(2026, 4, 30, 12, tzinfo=dt.timezone.utc)
    event = (1, "t", "c", "u", "s", None, late, "AD_CLICK", None, "live", late + dt.timedelta(days=2), None)
    spark.createDataFrame([event], AD_EVENTS).write.parquet(f"{folder}/ad_events.parquet")
    return str(folder)


def test_retention_over_many_batches_takes_few_files(spark, tmp_path):
    store = work_path(spark, "hot-retained")
    rows = retain_hot_metrics(spark, _tables(spark, tmp_path), as_of="2026-05-31", store=store).collect()
    assert [(r.metric_date, r.value) for r in rows] == [(DAY, 500)]
    assert len(spark.read.parquet(f"{store}/increments").inputFiles()) < 100


def test_a_rebuild_over_many_batches_takes_few_files(spark, tmp_path):
    store = work_path(spark, "hot-rebuilt")
    rows = rebuild_hot_metrics(spark, _tables(spark, tmp_path), store=store).collect()
    assert {r.metric_date: r.value for r in rows} == {DAY - dt.timedelta(days=1): 1, DAY: 500}
    assert len(spark.read.parquet(f"{store}/increments").inputFiles()) < 100


def test_carts_count_as_long_as_the_window_is_open(spark):
    click = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(1, "t", "c", "u", "s", click, "AD_CLICK"),
            (2, "t", "c", "u", "s", click + dt.timedelta(days=2, hours=20), "ADD_TO_CART"),
            (3, "t", "c", "v", "s", click, "AD_CLICK"),
            (4, "t", "c", "v", "s", click + dt.timedelta(days=3, hours=1), "ADD_TO_CART")]
    events = spark.createDataFrame(rows, "event_id long, tenant_id string, campaign_id string, user_id string, "
                                         "session_id string, ts timestamp, event_type string")
    found = cold_metric(events, "click_to_basket", DAY, DAY, window="3 days").collect()
    assert [r.value for r in found] == [1]
