"""Attribution of clicks to impressions and of add-to-cart events to clicks.

All matching happens within one tenant, user, session and (by default)
campaign. Types match as exact text and a null key part matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.events import AD_CLICK, AD_IMPRESSION, ADD_TO_CART
from adpulse.functions.time import duration_us
from adpulse.operators.lookups import latest_before, range_lookup

# The attribution key: tenant, user, session and campaign.
ATTRIBUTION_KEY = ["tenant_id", "user_id", "session_id", "campaign_id"]

CLICK_COLS = ["event_id", "tenant_id", "campaign_id", "user_id", "session_id", "ts"]


def _of_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.where((F.col("event_type") == F.lit(event_type)) & F.col("ts").isNotNull())


def clicks_with_conversion(events: DataFrame, window: str | int = "30 minutes",
                           match_campaign: bool = True, keys: list[str] | None = None,
                           clicks: DataFrame | None = None) -> DataFrame:
    """One row per click (``AD_CLICK`` with a time) with ``converted`` and ``first_cart_ts``.

    A click converts when an ``ADD_TO_CART`` with the same key follows it:
    click ts < cart ts <= click ts + window. A cart at the same instant does not
    count, one exactly on the bound does. ``first_cart_ts`` is the earliest such
    cart. ``keys`` overrides the key (for example a derived session column);
    ``clicks`` restricts which clicks are answered (carts are always all carts).
    """
    if keys is None:
        keys = ATTRIBUTION_KEY if match_campaign else ATTRIBUTION_KEY[:3]
    w_us = duration_us(window)
    probe = clicks if clicks is not None else _of_type(events, AD_CLICK)
    carts = _of_type(events, ADD_TO_CART)
    res = range_lookup(probe, carts, keys, value=F.unix_micros("ts"), agg=F.min,
                       lo_us=1, hi_us=w_us, out="_first_cart_us", dedup_id="event_id")
    return (res.withColumn("converted", F.col("_first_cart_us").isNotNull())
            .withColumn("first_cart_ts", F.timestamp_micros("_first_cart_us"))
            .drop("_first_cart_us"))


def attribute_impressions(events: DataFrame) -> DataFrame:
    """Each click with the latest earlier impression of the same key, or null.

    Among impressions at that latest time the smallest event_id wins; an
    impression at the click's own time is not before it. Adds
    ``impression_event_id`` and ``impression_ts``.
    """
    clicks = _of_type(events, AD_CLICK).select(*CLICK_COLS)
    imps = _of_type(events, AD_IMPRESSION)
    value = F.struct(F.unix_micros("ts").alias("t"), (-F.col("event_id")).alias("neg_id"),
                     F.col("ts").alias("imp_ts"))
    res = latest_before(clicks, imps, ATTRIBUTION_KEY, value, out="_imp", dedup_id="event_id")
    return (res.withColumn("impression_event_id", -F.col("_imp.neg_id"))
            .withColumn("impression_ts", F.col("_imp.imp_ts")).drop("_imp"))


def credit_carts(events: DataFrame, window: str | int = "30 minutes") -> DataFrame:
    """Each cart with a value, credited to the latest qualifying earlier click.

    A click qualifies when it has the cart's key and click ts < cart ts <= click
    ts + window; ties on time go to the smallest click event_id. Carts with no
    such click have null ``click_event_id``. One row per cart event.
    """
    w_us = duration_us(window)
    carts = (_of_type(events, ADD_TO_CART).where(F.col("basket_value_cents").isNotNull())
             .select("event_id", *ATTRIBUTION_KEY, "ts", "basket_value_cents"))
    clicks = _of_type(events, AD_CLICK)
    value = F.struct(F.unix_micros("ts").alias("t"), (-F.col("event_id")).alias("neg_id"),
                     F.col("ts").alias("click_ts"), F.col("event_id").alias("click_event_id"))
    res = range_lookup(carts, clicks, ATTRIBUTION_KEY, value, agg=F.max, lo_us=-w_us, hi_us=-1,
                       out="_click", dedup_id="event_id")
    return (res.withColumn("click_event_id", F.col("_click.click_event_id"))
            .withColumn("click_ts", F.col("_click.click_ts")).drop("_click"))


def carts_after_click(events: DataFrame, window: str | int = "30 minutes",
                      carts: DataFrame | None = None) -> DataFrame:
    """Each cart with ``after_click``: some click of its key lies in [cart - window, cart)."""
    w_us = duration_us(window)
    probe = carts if carts is not None else _of_type(events, ADD_TO_CART)
    res = range_lookup(probe, _of_type(events, AD_CLICK), ATTRIBUTION_KEY, F.lit(1), agg=F.max,
                       lo_us=-w_us, hi_us=-1, out="_hit", dedup_id="event_id")
    return res.withColumn("after_click", F.col("_hit").isNotNull()).drop("_hit")
