"""Laws the jobs must keep, checked on the generated tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators.facts import campaign_facts, rollup_facts
from adpulse.plans import attribution, hot, rollups
from adpulse.session import work_path
from adpulse.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _exact_users(events, event_type):
    return {(r.tenant_id, r.campaign_id): r.n for r in events.where(
        (F.col("event_type") == event_type) & F.col("campaign_id").isNotNull()
        & F.col("user_id").isNotNull()).groupBy("tenant_id", "campaign_id")
        .agg(F.count_distinct("user_id").alias("n")).collect()}


def test_approx_distinct_users_within_five_percent(spark, sf001):
    ev = read_table(spark, sf001, "ad_events")
    imp, clk = _exact_users(ev, "AD_IMPRESSION"), _exact_users(ev, "AD_CLICK")
    rows = rollups.approx_distinct_users(spark, sf001).collect()
    assert {(r.tenant_id, r.campaign_id) for r in rows} == set(imp) | set(clk)
    for r in rows:
        for est, exact in ((r.approx_impressed_users, imp.get((r.tenant_id, r.campaign_id), 0)),
                           (r.approx_clicking_users, clk.get((r.tenant_id, r.campaign_id), 0))):
            assert (est == 0) == (exact == 0)
            assert abs(est - exact) <= 0.05 * exact
    again = rollups.approx_distinct_users(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_shard_key_is_not_concatenation(spark):
    from adpulse.functions.hashing import campaign_key_text
    df = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("a", None), ("a", "")], "t string, c string")
    keys = [r.k for r in df.select(campaign_key_text(F.col("t"), F.col("c")).alias("k")).collect()]
    assert len(set(keys)) == 4


def test_rebuild_twice_is_stable(spark, sf0001):
    store = work_path(spark, "rebuild-test")
    once = sorted(map(tuple, hot.rebuild_hot_metrics(spark, sf0001, store=store).collect()))
    twice = sorted(map(tuple, hot.rebuild_hot_metrics(spark, sf0001, store=store).collect()))
    assert once == twice


def test_hourly_sums_to_daily_and_conversions_bounded(spark, sf0001):
    facts = campaign_facts(read_table(spark, sf0001, "ad_events"))
    daily = rollup_facts(facts, "day")
    hourly = rollup_facts(facts, "hour").groupBy(
        "tenant_id", "campaign_id", "metric_date", "metric_type").agg(F.sum("value").alias("value"))
    assert _rows(daily.select(*hourly.columns)) == _rows(hourly)
    pivot = daily.groupBy("tenant_id", "campaign_id", "metric_date").pivot(
        "metric_type", ["clicks", "click_to_basket"]).sum("value").fillna(0)
    assert pivot.where(F.col("click_to_basket") > F.col("clicks")).count() == 0


def test_tenants_are_isolated(spark, sf0001):
    ev = read_table(spark, sf0001, "ad_events")
    tenant = ev.select("tenant_id").first().tenant_id
    alone = rollup_facts(campaign_facts(ev.where(F.col("tenant_id") == tenant)), "day")
    within = rollup_facts(campaign_facts(ev), "day").where(F.col("tenant_id") == tenant)
    assert _rows(alone) == _rows(within)


def test_revenue_never_exceeds_cart_value(spark, sf0001):
    rev = attribution.attributed_revenue(spark, sf0001).agg(F.sum("revenue_cents")).first()[0]
    ev = read_table(spark, sf0001, "ad_events").where(F.col("event_type") == "ADD_TO_CART")
    total = ev.dropDuplicates(["event_id"]).agg(F.sum("basket_value_cents")).first()[0]
    assert rev <= total


@pytest.mark.parametrize("job", [hot.hot_clicks, hot.campaign_time_series])
def test_range_parameters(spark, sf0001, job):
    full = job(spark, sf0001).count()
    part = job(spark, sf0001, start="2026-04-01", end="2026-04-30").count()
    assert 0 < part <= full
