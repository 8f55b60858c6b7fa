"""Attribution jobs: impressions behind clicks, carts behind clicks, revenue and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.events import AD_IMPRESSION, ADD_TO_CART
from adpulse.functions.time import seconds_between, utc_date
from adpulse.operators.attribution import (attribute_impressions, carts_after_click,
                                           clicks_with_conversion, credit_carts)
from adpulse.operators.facts import FACT_COLS
from adpulse.operators.facts import campaign_facts as build_facts
from adpulse.operators.ranking import top_k
from adpulse.plans._common import WINDOW, table


def impression_to_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the latest earlier impression of its tenant, user, session and campaign."""
    res = attribute_impressions(table(spark, data_dir, "ad_events"))
    return res.select(F.col("event_id").alias("click_event_id"), "tenant_id", "campaign_id",
                      F.col("ts").alias("click_ts"), "impression_event_id")


def click_to_basket(spark: SparkSession, data_dir: str, window: str = WINDOW,
                    match_campaign: bool = True) -> DataFrame:
    """Each click, flagged when an add-to-cart of the same key follows within the window."""
    res = clicks_with_conversion(table(spark, data_dir, "ad_events"), window, match_campaign)
    return res.select(F.col("event_id").alias("click_event_id"), "tenant_id", "campaign_id",
                      F.col("ts").alias("click_ts"), "converted")


def campaign_facts(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Impression, click and click-to-basket facts from raw ad events."""
    return build_facts(table(spark, data_dir, "ad_events"), window).select(*FACT_COLS)


def _campaign_clicks(events: DataFrame, window: str) -> DataFrame:
    clicks = (events.where((F.col("event_type") == "AD_CLICK") & F.col("campaign_id").isNotNull()
                           & F.col("ts").isNotNull())
              .select("event_id", "tenant_id", "campaign_id", "user_id", "session_id", "ts"))
    return clicks_with_conversion(events, window, clicks=clicks)


def conversion_rate(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Clicks, converted clicks and their ratio per campaign and click day."""
    conv = _campaign_clicks(table(spark, data_dir, "ad_events"), window)
    return (conv.groupBy("tenant_id", "campaign_id", utc_date("ts").alias("click_date"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_if("converted").alias("converted_clicks"))
            .withColumn("conversion_rate",
                        F.col("converted_clicks").cast("double") / F.col("clicks")))


def click_to_cart_latency(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Per campaign, how soon the first qualifying cart follows a converted click."""
    conv = clicks_with_conversion(table(spark, data_dir, "ad_events"), window).where("converted")
    delay = seconds_between("first_cart_ts", "ts")
    return (conv.groupBy("tenant_id", "campaign_id")
            .agg(F.count(F.lit(1)).alias("converted_clicks"),
                 F.avg(delay).alias("avg_delay_seconds"), F.max(delay).alias("max_delay_seconds")))


def impression_click_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, clicks, attributed clicks and the time from impression to click."""
    res = attribute_impressions(table(spark, data_dir, "ad_events"))
    lat = F.when(F.col("impression_ts").isNotNull(), seconds_between("ts", "impression_ts"))
    return (res.groupBy("tenant_id", "campaign_id")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count(F.col("impression_event_id")).alias("attributed_clicks"),
                 F.avg(lat).alias("avg_latency_seconds"), F.max(lat).alias("max_latency_seconds")))


def credited_carts(events: DataFrame, window: str = WINDOW) -> DataFrame:
    return credit_carts(events, window).where(F.col("click_event_id").isNotNull())


def attributed_revenue(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Cart value credited once to the latest qualifying click, per campaign and click day."""
    cr = credited_carts(table(spark, data_dir, "ad_events"), window)
    return (cr.groupBy("tenant_id", "campaign_id", utc_date("click_ts").alias("click_date"))
            .agg(F.count(F.lit(1)).alias("carts"),
                 F.sum("basket_value_cents").cast("long").alias("revenue_cents")))


def return_on_ad_spend(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Attributed revenue against reported spend for every campaign."""
    cr = credited_carts(table(spark, data_dir, "ad_events"), window)
    revenue = cr.groupBy("tenant_id", "campaign_id").agg(
        F.sum("basket_value_cents").cast("long").alias("revenue"))
    camps = table(spark, data_dir, "campaigns").select("tenant_id", "campaign_id")
    return (camps.join(revenue, ["tenant_id", "campaign_id"], "left")
            .join(_spend(spark, data_dir), ["tenant_id", "campaign_id"], "left")
            .select("tenant_id", "campaign_id",
                    F.coalesce(F.col("revenue"), F.lit(0)).cast("long").alias("revenue_cents"),
                    "spend_cents",
                    F.try_divide(F.col("revenue_cents").cast("double"),
                                 F.col("spend_cents").cast("double")).alias("roas")))


def _spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ad_spend").groupBy("tenant_id", "campaign_id").agg(
        F.sum("spend_cents").cast("long").alias("spend_cents"))


def campaign_performance_report(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Every campaign's impressions, reach, clicks, baskets, revenue and spend over all time.

    ``baskets`` counts clicks followed by a cart within the window; revenue is the
    value of all carts that follow any click so, each cart once.
    """
    campaign = ["tenant_id", "campaign_id"]
    ev = table(spark, data_dir, "ad_events")
    timed = ev.where(F.col("campaign_id").isNotNull() & F.col("ts").isNotNull())
    shown = (timed.where(F.col("event_type") == AD_IMPRESSION).groupBy(*campaign, "user_id")
             .agg(F.count_distinct("event_id").alias("shown"))
             .groupBy(*campaign).agg(F.sum("shown").alias("impressions"),
                                     F.count("user_id").alias("reached_users")))
    clicked = _campaign_clicks(ev, window).groupBy(*campaign).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if("converted").alias("baskets"))
    carts = timed.where((F.col("event_type") == ADD_TO_CART) & F.col("basket_value_cents").isNotNull()).select(
        "event_id", *campaign, "user_id", "session_id", "ts", "basket_value_cents")
    earned = (carts_after_click(ev, window, carts=carts).where("after_click").groupBy(*campaign)
              .agg(F.sum("basket_value_cents").cast("long").alias("revenue_cents")))
    report = table(spark, data_dir, "campaigns").select(*campaign, "campaign_name", "channel")
    for part in (shown, clicked, earned, _spend(spark, data_dir)):
        report = report.join(part, campaign, "left")
    counts = ["impressions", "reached_users", "clicks", "baskets", "revenue_cents"]
    return report.fillna(0, counts).select(
        *campaign, "campaign_name", "channel", *counts, "spend_cents",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double"))
        .alias("click_through_rate"),
        F.try_divide(F.col("spend_cents").cast("double"), F.col("clicks").cast("double"))
        .alias("cost_per_click_cents"))


def retargeting_audience(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Per campaign, the users who clicked its ads but never put anything in the basket after it."""
    clicks = _campaign_clicks(table(spark, data_dir, "ad_events"), window).where("user_id IS NOT NULL")
    return (clicks.groupBy("tenant_id", "campaign_id", "user_id")
            .agg(F.count(F.lit(1)).alias("clicks"), F.max("ts").alias("last_click_ts"),
                 F.bool_or("converted").alias("_bought"))
            .where("NOT _bought").drop("_bought"))


def top_products_after_click(spark: SparkSession, data_dir: str, window: str = WINDOW,
                             k: int = 10) -> DataFrame:
    """Per tenant, the k products most often added to cart within the window after a click."""
    ev = table(spark, data_dir, "ad_events")
    carts = ev.where((F.col("event_type") == ADD_TO_CART) & F.col("product_id").isNotNull()
                     & F.col("ts").isNotNull()).select(
        "event_id", "tenant_id", "user_id", "session_id", "campaign_id", "product_id", "ts")
    hits = carts_after_click(ev, window, carts=carts).where("after_click")
    counts = hits.groupBy("tenant_id", "product_id").agg(F.count(F.lit(1)).alias("carts"))
    ranked = top_k(counts, ["tenant_id"], [F.col("carts").desc(), F.col("product_id").asc()], k,
                   spread_by="product_id")
    return ranked.select("tenant_id", F.col("rank").cast("int"), "product_id", "carts")
