"""Time-ordered lookups between two event sets sharing a key.

Spark has no as-of or interval join. Both are expressed here as one union of
the two sides followed by a window, so no pair of rows is ever materialised:

* :func:`range_lookup` aggregates build rows whose time lies within a bounded
  offset of each probe row. Rows are cut into buckets as wide as the window, and
  each build row is copied into the (at most two) probe buckets that can see
  it, so a busy key is spread over many tasks.
* :func:`latest_before` finds the latest build row strictly before each probe
  with unbounded look-back. It works per (key, day) and carries each day's last
  build row forward through a small per-day summary.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.time import DAY_US, floor_div
from adpulse.operators.dedup import drop_copies

_T, _B, _V, _SIDE = "_t", "_b", "_v", "_side"


def _keys_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _split_probes(probes: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    present = _keys_present(keys)
    return probes.where(present), probes.where(~present)


def _finish(keyed: DataFrame, unkeyed: DataFrame, out: str, dtype,
            dedup_id: str | None, keys: list[str]) -> DataFrame:
    if dedup_id:
        keyed = drop_copies(keyed, [*keys, _B, dedup_id])
        unkeyed = drop_copies(unkeyed, [dedup_id])
    keyed = keyed.drop(_B)
    unkeyed = unkeyed.withColumn(out, F.lit(None).cast(dtype))
    return keyed.unionByName(unkeyed.select(*keyed.columns))


def range_lookup(probes: DataFrame, builds: DataFrame, keys: list[str], value: Column,
                 agg: Callable[[Column], Column], lo_us: int, hi_us: int, out: str,
                 probe_ts: str = "ts", build_ts: str = "ts",
                 dedup_id: str | None = None) -> DataFrame:
    """Add the value of one build with equal keys and time in [t + lo, t + hi].

    With ``agg`` F.min it is the earliest such build, with F.max the latest;
    of builds at that time, the one with the smallest or largest value. The
    window frames only grow from row to row, so a key's bucket takes linear time.
    ``t`` is the probe's time, in microseconds. Probes with a null key part
    match nothing and get null. With ``dedup_id`` the result has one row per
    probe id (copies of a probe land in the same partition, so this costs no
    extra shuffle).
    """
    if hi_us < lo_us:
        raise ValueError("empty lookup window")
    width = hi_us - lo_us + 1
    keyed, unkeyed = _split_probes(probes, keys)
    p = (keyed.withColumn(_T, F.unix_micros(F.col(probe_ts)))
         .withColumn(_B, floor_div(F.col(_T), width)).withColumn(_SIDE, F.lit(0)))
    b_t = F.unix_micros(F.col(build_ts))
    b = (builds.where(_keys_present(keys) & F.col(build_ts).isNotNull())
         .select(*keys, b_t.alias(_T), value.alias(_V))
         .withColumn(_B, F.explode(F.sequence(floor_div(F.col(_T) - F.lit(hi_us), width),
                                              floor_div(F.col(_T) - F.lit(lo_us), width))))
         .withColumn(_SIDE, F.lit(1)))
    u = p.unionByName(b, allowMissingColumns=True)
    bucket = Window.partitionBy(*keys, _B)
    w = (bucket.orderBy(-F.col(_T)).rangeBetween(Window.unboundedPreceding, -lo_us) if agg is F.min
         else bucket.orderBy(_T).rangeBetween(Window.unboundedPreceding, hi_us))
    nearest = agg(F.when(F.col(_SIDE) == 1, F.struct(F.col(_T).alias("t"), F.col(_V).alias("v")))).over(w)
    inside = (F.col("_near.t") - F.col(_T)).between(lo_us, hi_us)
    res = (u.withColumn("_near", nearest).where(F.col(_SIDE) == 0)
           .withColumn(out, F.when(inside, F.col("_near.v"))).drop(_T, _V, _SIDE, "_near"))
    dtype = b.schema[_V].dataType
    return _finish(res, unkeyed, out, dtype, dedup_id, keys)


def latest_before(probes: DataFrame, builds: DataFrame, keys: list[str], value: Column, out: str,
                  probe_ts: str = "ts", build_ts: str = "ts", bucket_us: int = DAY_US,
                  dedup_id: str | None = None) -> DataFrame:
    """Add ``out = max(value)`` over builds with equal keys strictly before the probe.

    ``value`` should be a struct led by the build time, so that the maximum
    is the latest build row (later fields break ties). Equal times do not
    count as before. Probes with a null key part get null.
    """
    keyed, unkeyed = _split_probes(probes, keys)
    p = (keyed.withColumn(_T, F.unix_micros(F.col(probe_ts)))
         .withColumn(_B, floor_div(F.col(_T), bucket_us)).withColumn(_SIDE, F.lit(0)))
    b = (builds.where(_keys_present(keys) & F.col(build_ts).isNotNull())
         .select(*keys, F.unix_micros(F.col(build_ts)).alias(_T), value.alias(_V))
         .withColumn(_B, floor_div(F.col(_T), bucket_us)).withColumn(_SIDE, F.lit(1)))
    u = p.unionByName(b, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _B).orderBy(_T).rangeBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("_within", F.max(_V).over(w))
    day_last = u.groupBy(*keys, _B).agg(F.max(_V).alias("_day_last"))
    wd = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = day_last.select(*keys, _B, F.max("_day_last").over(wd).alias("_carry"))
    res = (u.where(F.col(_SIDE) == 0).join(carry, on=[*keys, _B], how="left")
           .withColumn(out, F.coalesce(F.col("_within"), F.col("_carry")))
           .drop(_T, _V, _SIDE, "_within", "_carry"))
    dtype = b.schema[_V].dataType
    return _finish(res, unkeyed, out, dtype, dedup_id, keys)
