"""Hand-built cases: sessions, attribution, routing and payload decoding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.operators.attribution import attribute_impressions, clicks_with_conversion
from adpulse.operators.facts import campaign_facts, rollup_facts
from adpulse.operators.metrics import cold_metric, tier

BASE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

# user, type, event minute, arrival minute (minutes from BASE); None is a null type.
SESSION_ROWS = [
    ("a", "view", 0, 0), ("a", "CLICK", 10, 10), ("a", "purchase", 20, 20), ("a", "View", 50, 50),
    ("a", "click", 81, 81), ("b", "view", 10, 10), ("b", "click", 5, 11), ("c", "AD_CLICK", 0, 0),
    ("c", None, 1, 1), ("d", "view", 0, 100), ("d", "view", 1, 101),
]


def _minutes(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - BASE).total_seconds() // 60)


@pytest.fixture(scope="module")
def session_events(spark):
    ordered = sorted(SESSION_ROWS, key=lambda r: r[3])
    rows = [(i, u, t, BASE + dt.timedelta(minutes=e), BASE + dt.timedelta(minutes=a))
            for i, (u, t, e, a) in enumerate(ordered)]
    return spark.createDataFrame(
        rows, "seq long, user_id string, event_type string, ts timestamp, arrival_ts timestamp")


def _summaries(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.user_id, []).append((_minutes(r.session_start), _minutes(r.session_end),
                                              r.view_count, r.click_count))
    return {k: sorted(v) for k, v in out.items()}


ATTRIBUTION_ROWS = """
1,t1,c1,u1,s1,AD_IMPRESSION,2025-07-01 10:00:00
2,t1,c1,u1,s1,AD_IMPRESSION,2025-07-01 10:02:00
3,t1,c1,u1,s1,AD_CLICK,2025-07-01 10:05:00
4,t1,c1,u1,s1,AD_CLICK,2025-07-01 10:06:00
5,t1,c1,u1,s1,ADD_TO_CART,2025-07-01 10:10:00
6,t1,c1,u1,s1,ADD_TO_CART,2025-07-01 10:12:00
7,t1,c1,u1,s2,AD_CLICK,2025-07-02 09:00:00
8,t1,c1,u1,s2,ADD_TO_CART,2025-07-02 09:30:00
9,t1,c1,u2,s3,ADD_TO_CART,2025-07-01 11:00:00
10,t1,c1,u2,s3,AD_CLICK,2025-07-01 11:05:00
11,t1,c1,u2,s3,ADD_TO_CART,2025-07-01 11:35:00.001
12,t1,c2,u2,s3,ADD_TO_CART,2025-07-01 11:10:00
13,t1,c1,u3,s4,AD_CLICK,2025-07-01 23:50:00
14,t1,c1,u3,s4,ADD_TO_CART,2025-07-02 00:05:00
15,t2,c1,u1,s1,AD_CLICK,2025-07-01 10:05:00
16,t1,c1,u4,s5,AD_CLICK,2025-07-01 12:00:00
17,t1,c1,u4,s5,ADD_TO_CART,2025-07-01 12:00:00
18,t1,c1,u4,s5,AD_IMPRESSION,2025-07-01 12:00:00
19,t1,c1,u4,s6,ADD_TO_CART,2025-07-01 12:05:00
20,t1,c1,u2,s3,PRODUCT_VIEW,2025-07-01 10:55:00
"""


@pytest.fixture(scope="module")
def ad_events(spark):
    rows = []
    for line in ATTRIBUTION_ROWS.strip().splitlines():
        eid, t, c, u, s, typ, ts = line.split(",")
        when = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
        rows.append((int(eid), t, c, u, s, None, when, typ))
    df = spark.createDataFrame(rows, "event_id long, tenant_id string, campaign_id string, "
                                     "user_id string, session_id string, product_id string, "
                                     "ts timestamp, event_type string")
    # Repeated deliveries of every row must change nothing.
    return df.unionByName(df)


def test_impression_before_click(ad_events):
    got = {r.event_id: r.impression_event_id for r in attribute_impressions(ad_events).collect()}
    assert got == {3: 2, 4: 2, 7: None, 10: None, 13: None, 15: None, 16: None}


def test_click_to_basket(ad_events):
    got = {r.event_id: r.converted for r in clicks_with_conversion(ad_events).collect()}
    assert got == {3: True, 4: True, 7: True, 10: False, 13: True, 15: False, 16: False}
    loose = {r.event_id: r.converted
             for r in clicks_with_conversion(ad_events, match_campaign=False).collect()}
    assert loose[10] is True


def test_daily_rollup_and_cold_totals(ad_events):
    daily = rollup_facts(campaign_facts(ad_events), "day").where(
        (F.col("tenant_id") == "t1") & (F.col("campaign_id") == "c1"))
    got = {(str(r.metric_date), r.metric_type): r.value for r in daily.collect()}
    assert got == {("2025-07-01", "impressions"): 3, ("2025-07-01", "clicks"): 5,
                   ("2025-07-02", "clicks"): 1, ("2025-07-01", "click_to_basket"): 3,
                   ("2025-07-02", "click_to_basket"): 1}
    for metric, users in (("impressions", 2), ("clicks", 4), ("click_to_basket", 2)):
        row = cold_metric(ad_events, metric).where(
            (F.col("tenant_id") == "t1") & (F.col("campaign_id") == "c1")).first()
        assert row.value == users
    one_day = cold_metric(ad_events, "click_to_basket", "2025-07-01", "2025-07-01").where(
        (F.col("tenant_id") == "t1") & (F.col("campaign_id") == "c1")).first()
    assert one_day.value == 2
    unknown = cold_metric(ad_events, "clicks").where(F.col("campaign_id") == "nope").count()
    assert unknown == 0


@pytest.mark.parametrize("start,end,coded,span", [
    (None, None, "hot", "cold"),
    ("2025-07-01", "2025-07-01", "hot", "hot"),
    ("2025-06-30", "2025-06-30", "cold", "cold"),
    ("2025-07-01", "2025-07-07", "hot", "hot"),
    ("2025-07-01", "2025-07-15", "hot", "hot"),
    ("2024-01-01", "2024-12-31", "cold", "cold"),
    ("2025-07-20", "2025-08-15", "hot", "hot"),
    ("2024-01-01", "2025-07-31", "hot", "cold"),
])
def test_routing(start, end, coded, span):
    assert tier(end, "2025-07-31", 30, start) == coded
    assert tier(end, "2025-07-31", 30, start, policy="span") == span


# Payloads made up for the test, including deliberately broken ones.
PAYLOADS = [
    ('{"userId":"u1","eventType":"view","eventTime":1000}', None, "u1"),
    ('{"userId":7,"eventType":"view","eventTime":1000}', None, "7"),
    ('{"userId":"u1","eventType":"view","eventTime":1000,"x":1}', None, "u1"),
    ('{"userId":"u1","eventType":"view","eventTime":"1000"}', "malformed", None),
    ('{"userId":"u1","eventType":"view"}', "missing_time", None),
    ('{"userid":"u1","eventTime":1000}', "missing_user", None),
    ('{bad', "malformed", None),
    ('null', "malformed", None),
    ('[1]', "malformed", None),
    ('', "malformed", None),
    (None, "malformed", None),
    ('{"userId":7.5,"eventTime":1000}', "malformed", None),
    ('{ "userId" : "u2" , "eventTime" : 5 }', None, "u2"),
]
