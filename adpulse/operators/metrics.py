"""The hot table (summed increments) and the cold path (distinct users from raw events).

Hot lookups count events; cold lookups count people. Daily distinct counts are
never summed into range counts: a range is answered from per-user activity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.events import AD_CLICK, AD_IMPRESSION
from adpulse.functions.time import duration_us, utc_date
from adpulse.operators.attribution import clicks_with_conversion

CELL = ["tenant_id", "campaign_id", "metric_date", "metric_type"]
RESULT_COLS = ["tenant_id", "campaign_id", "measure", "value"]

# Raw event type behind each cold metric.
EVENT_TYPE_BY_METRIC = {"impressions": AD_IMPRESSION, "clicks": AD_CLICK,
                        "click_to_basket": AD_CLICK}

# Open range bounds, as SQL literals (Python cannot render year 1 in ISO form).
MIN_DATE = "DATE'0001-01-01'"
MAX_DATE = "DATE'9999-12-31'"


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_in_range(col: Column, start=None, end=None) -> Column:
    """Inclusive, optional date bounds on a date column."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (col <= F.lit(as_date(end)))
    return cond


def ts_in_dates(ts: Column, start=None, end=None, after: str | int = 0) -> Column:
    """Timestamps whose UTC date lies in the optional inclusive range, or less than ``after`` behind it.

    Written as plain comparisons with UTC midnights so that Parquet row-group
    statistics and archive partition pruning can use them.
    """
    cond = ts.isNotNull()
    if start is not None:
        lo = dt.datetime.combine(as_date(start), dt.time(), dt.timezone.utc)
        cond = cond & (ts >= F.lit(lo))
    if end is not None:
        hi = dt.datetime.combine(as_date(end) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        hi += dt.timedelta(microseconds=duration_us(after))
        cond = cond & (ts < F.lit(hi))
    return cond


# ---------------------------------------------------------------- hot table

def merge_increments(increments: DataFrame) -> DataFrame:
    """The hot table: increments summed per cell, each (batch, cell) counted once.

    A replayed batch repeats its rows unchanged, so keeping one value per
    batch and cell makes replays no-ops; batch order does not matter.
    """
    return (increments.groupBy(*CELL, "batch_id").agg(F.max("value").alias("value"))
            .groupBy(*CELL).agg(F.sum("value").alias("value")))


def retain(hot: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows dated at most ``days`` before ``as_of`` (inclusive); later dates are kept."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    return hot.where(F.col("metric_date") >= F.lit(cutoff))


def hot_metric(hot: DataFrame, metric_type: str, start=None, end=None,
               not_before=None) -> DataFrame:
    """Sum of one metric per campaign over an optional inclusive date range."""
    cond = (F.col("metric_type") == F.lit(metric_type)) & date_in_range(
        F.col("metric_date"), start, end)
    if not_before is not None:
        cond = cond & (F.col("metric_date") >= F.lit(as_date(not_before)))
    return (hot.where(cond).groupBy("tenant_id", "campaign_id")
            .agg(F.sum("value").cast("long").alias("value"))
            .select("tenant_id", "campaign_id", F.lit("events").alias("measure"), "value"))


# ---------------------------------------------------------------- cold path

def metric_users(events: DataFrame, metric_type: str, start=None, end=None,
                 window: str | int = "30 minutes") -> DataFrame:
    """(tenant_id, campaign_id, user_id, ts) of qualifying actions dated in range.

    impressions: exact AD_IMPRESSION; clicks: exact AD_CLICK; click_to_basket:
    an AD_CLICK converted by a later cart of the same key within the window
    (the cart itself may fall after ``end``).
    """
    etype = EVENT_TYPE_BY_METRIC[metric_type]
    base = events.where((F.col("event_type") == F.lit(etype)) & F.col("campaign_id").isNotNull()
                        & F.col("user_id").isNotNull() & ts_in_dates(F.col("ts"), start, end))
    if metric_type != "click_to_basket":
        return base.select("tenant_id", "campaign_id", "user_id", "ts")
    base = base.where(F.col("session_id").isNotNull())
    carts = events.where(ts_in_dates(F.col("ts"), start, end, after=window))
    conv = clicks_with_conversion(
        carts, window, clicks=base.select("event_id", "tenant_id", "campaign_id", "user_id",
                                          "session_id", "ts"))
    return conv.where("converted").select("tenant_id", "campaign_id", "user_id", "ts")


def cold_metric(events: DataFrame, metric_type: str, start=None, end=None,
                window: str | int = "30 minutes") -> DataFrame:
    """Distinct users per campaign with the metric's action in the date range."""
    return (metric_users(events, metric_type, start, end, window)
            .groupBy("tenant_id", "campaign_id")
            .agg(F.count_distinct("user_id").alias("value"))
            .select("tenant_id", "campaign_id", F.lit("users").alias("measure"), "value"))


def tier(end, as_of, days: int = 30, start=None, policy: str = "end_date") -> str:
    """'hot' or 'cold' for one question.

    end_date policy: hot when ``end`` is absent or at most ``days`` before
    ``as_of`` (future ends included); ``start`` is ignored. span policy: also
    requires ``start`` present and at most ``days`` before ``as_of``.
    """
    as_of = as_date(as_of)
    hot = end is None or (as_of - as_date(end)).days <= days
    if policy == "span":
        hot = hot and start is not None and (as_of - as_date(start)).days <= days
    elif policy != "end_date":
        raise ValueError("policy is 'end_date' or 'span'")
    return "hot" if hot else "cold"


def routed_metric(campaigns: DataFrame, hot: DataFrame, events: DataFrame, metric_type: str,
                  start=None, end=None, as_of="2026-05-30", days: int = 30,
                  window: str | int = "30 minutes") -> DataFrame:
    """Answer one metric for every campaign from the tier the range selects.

    The tier is decided once, on the driver, from the parameters; only that
    store is read. Campaigns with no match get 0.
    """
    chosen = tier(end, as_of, days)
    if chosen == "hot":
        cutoff = as_date(as_of) - dt.timedelta(days=days)
        answer = hot_metric(hot, metric_type, start, end, not_before=cutoff)
        measure = "events"
    else:
        answer = cold_metric(events, metric_type, start, end, window)
        measure = "users"
    keys = campaigns.select("tenant_id", "campaign_id")
    return (keys.join(answer.select("tenant_id", "campaign_id", "value"),
                      on=["tenant_id", "campaign_id"], how="left")
            .select("tenant_id", "campaign_id", F.lit(chosen).alias("tier"),
                    F.lit(measure).alias("measure"),
                    F.coalesce(F.col("value"), F.lit(0)).cast("long").alias("value")))


# ---------------------------------------------------------------- many ranges at once

def activity_intervals(activity: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, how many users have each pair of consecutive active days.

    ``activity`` has ``keys``, ``user_id`` and ``day``. A user active on days
    d1 < d2 < ... contributes rows (null, d1), (d1, d2), ...; the table size is
    bounded by the number of day pairs, not by the number of users.
    """
    days = activity.select(*keys, "user_id", "day").distinct()
    w = Window.partitionBy(*keys, "user_id").orderBy("day")
    return (days.withColumn("prev_day", F.lag("day").over(w))
            .groupBy(*keys, "prev_day", "day").agg(F.count(F.lit(1)).alias("users")))


def users_in_ranges(ranges: DataFrame, intervals: DataFrame, keys: list[str],
                    id_col: str, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Exact distinct users per range id, from :func:`activity_intervals`.

    A user is active in [lo, hi] exactly when the first active day on or
    after lo exists and is at most hi; that day is the ``day`` of the one
    interval with prev_day < lo <= day. Null bounds are open.
    """
    r = ranges.select(id_col, *keys,
                      F.coalesce(F.col(lo), F.expr(MIN_DATE)).alias("_lo"),
                      F.coalesce(F.col(hi), F.expr(MAX_DATE)).alias("_hi"))
    i = intervals.alias("i")
    cond = [F.col(f"r.{k}") == F.col(f"i.{k}") for k in keys]
    cond += [F.col("i.prev_day").isNull() | (F.col("i.prev_day") < F.col("r._lo")),
             F.col("i.day") >= F.col("r._lo"), F.col("i.day") <= F.col("r._hi")]
    return (r.alias("r").join(i, on=cond, how="inner")
            .groupBy(F.col(f"r.{id_col}").alias(id_col))
            .agg(F.sum("i.users").cast("long").alias("value")))


def user_activity(events: DataFrame, start=None, end=None, window: str | int = "30 minutes") -> DataFrame:
    """Active days: (tenant_id, campaign_id, metric_type, user_id, day) for every cold metric, once each.

    The optional bounds hold for the day of the impression or click.
    """
    metric = F.when(F.col("event_type") == AD_IMPRESSION, F.lit("impressions")).otherwise(F.lit("clicks"))
    seen = events.where(F.col("event_type").isin(AD_IMPRESSION, AD_CLICK) & F.col("campaign_id").isNotNull()
                        & F.col("user_id").isNotNull() & ts_in_dates(F.col("ts"), start, end))
    baskets = metric_users(events, "click_to_basket", start, end, window).withColumn(
        "metric_type", F.lit("click_to_basket"))
    columns = ["tenant_id", "campaign_id", "metric_type", "user_id", utc_date("ts").alias("day")]
    return (seen.withColumn("metric_type", metric).select(*columns).union(baskets.select(*columns)).distinct())
