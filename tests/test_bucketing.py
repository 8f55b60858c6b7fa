"""The bucketed operators against plain single-pass versions on random rows.

Tiny bucket widths make almost every session and lookup cross buckets, so the
stitching between buckets is exercised on every row.
"""

import random

import pytest
from pyspark.sql import functions as F

from adpulse.functions.time import MINUTE_US
from adpulse.operators.lookups import latest_before, range_lookup
from adpulse.operators.overlap import shared_members

SCHEMA = "event_id long, k string, ts timestamp, arrival long, kind string"


def _rows(seed: int, n: int = 400):
    import datetime as dt
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    out = []
    t = 0
    for i in range(n):
        # Gaps cluster around the 30-minute threshold; ties happen on purpose.
        t += rnd.choice([0, 0, 1, 5, 29, 30, 31, 45, 120, 600])
        key = rnd.choice(["a", "b", "c", None]) if i % 17 else "a"
        out.append((i, key, base + dt.timedelta(minutes=t + rnd.choice([0, 0, -40, 3])),
                    rnd.randint(0, 10_000), rnd.choice(["imp", "click", "cart", None])))
    return out


@pytest.mark.parametrize("seed", [6, 7, 8])
def test_range_lookup_matches_pairs(spark, seed):
    df = spark.createDataFrame(_rows(seed), SCHEMA)
    probes = df.where(F.col("kind") == "click")
    builds = df.where(F.col("kind") == "cart")
    got = range_lookup(probes, builds, ["k"], F.unix_micros("ts"), F.min, 1, 30 * MINUTE_US,
                       "first", dedup_id="event_id").select("event_id", "first")
    p, b = probes.alias("p"), builds.alias("b")
    pairs = p.join(b, (F.col("p.k") == F.col("b.k")) & (F.col("b.ts") > F.col("p.ts"))
                   & (F.col("b.ts") <= F.col("p.ts") + F.expr("INTERVAL 30 MINUTES")), "left")
    want = pairs.groupBy(F.col("p.event_id").alias("event_id")).agg(
        F.min(F.unix_micros("b.ts")).alias("first"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("seed", [9, 10])
@pytest.mark.parametrize("bucket", [5 * MINUTE_US, 24 * 60 * MINUTE_US])
def test_latest_before_matches_pairs(spark, seed, bucket):
    df = spark.createDataFrame(_rows(seed), SCHEMA)
    probes = df.where(F.col("kind") == "click")
    builds = df.where(F.col("kind") == "imp")
    value = F.struct(F.unix_micros("ts").alias("t"), (-F.col("event_id")).alias("neg"))
    got = latest_before(probes, builds, ["k"], value, "best", bucket_us=bucket,
                        dedup_id="event_id").select("event_id", F.col("best.neg").alias("neg"))
    p, b = probes.alias("p"), builds.alias("b")
    pairs = p.join(b, (F.col("p.k") == F.col("b.k")) & (F.col("b.ts") < F.col("p.ts")), "left")
    want = pairs.groupBy(F.col("p.event_id").alias("event_id")).agg(
        F.max(F.struct(F.unix_micros("b.ts").alias("t"), (-F.col("b.event_id")).alias("neg")))
        .alias("best")).select("event_id", F.col("best.neg").alias("neg"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_users_in_ranges_matches_direct_counts(spark, seed):
    import datetime as dt

    from adpulse.operators.metrics import activity_intervals, users_in_ranges

    rnd = random.Random(seed)
    day0 = dt.date(2026, 3, 1)
    activity = [("t", rnd.choice(["c1", "c2"]), f"u{rnd.randint(0, 30)}",
                 day0 + dt.timedelta(days=rnd.randint(0, 40))) for _ in range(300)]
    acts = spark.createDataFrame(activity, "tenant_id string, campaign_id string, user_id string, "
                                           "day date")
    ranges = []
    for rid in range(60):
        lo = day0 + dt.timedelta(days=rnd.randint(-5, 45)) if rnd.random() < 0.8 else None
        hi = (lo or day0) + dt.timedelta(days=rnd.randint(0, 20)) if rnd.random() < 0.8 else None
        ranges.append((rid, "t", rnd.choice(["c1", "c2", "c3"]), lo, hi))
    req = spark.createDataFrame(ranges, "rid long, tenant_id string, campaign_id string, "
                                        "lo date, hi date")
    keys = ["tenant_id", "campaign_id"]
    got = {r.rid: r.value for r in users_in_ranges(
        req, activity_intervals(acts, keys), keys, "rid").collect()}
    for rid, _, campaign, lo, hi in ranges:
        users = {u for _, c, u, d in activity if c == campaign
                 and (lo is None or d >= lo) and (hi is None or d <= hi)}
        assert got.get(rid, 0) == len(users), rid


@pytest.mark.parametrize("block", [1, 3, 64])
def test_shared_members_match_sets(spark, block):
    rng = random.Random(block)
    rows = [("t1", f"g{rng.randrange(12)}", rng.randrange(30)) for _ in range(150)]
    rows += [("t1", f"g{g}", 99) for g in range(12)] + [("t2", "g1", 1), ("t2", "g2", 2)]
    got = shared_members(spark.createDataFrame(rows + rows[:20], "t string, g string, m long"),
                         ["t"], "g", "m", block=block)
    sets = {}
    for t, g, m in rows:
        sets.setdefault((t, g), set()).add(m)
    want = [(t, a, b, len(x), len(y), len(x & y)) for (t, a), x in sets.items()
            for (u, b), y in sets.items() if t == u and a < b and x & y]
    assert sorted(map(tuple, got.select("t", "group_a", "group_b", "size_a", "size_b", "shared")
                      .collect())) == sorted(want)


def test_shared_members_of_nobody(spark):
    nobody = spark.createDataFrame([], "t string, g string, m long")
    assert shared_members(nobody, ["t"], "g", "m").collect() == []
