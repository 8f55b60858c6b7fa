"""Rollups and reports over raw ad events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.events import AD_CLICK, AD_IMPRESSION, ADD_TO_CART, PRODUCT_VIEW
from adpulse.functions.time import utc_date
from adpulse.operators.dedup import one_per_event
from adpulse.operators.facts import campaign_facts, rollup_facts
from adpulse.operators.overlap import shared_members
from adpulse.operators.ranking import top_k
from adpulse.plans._common import WINDOW, table
from adpulse.plans.attribution import _campaign_clicks


def daily_campaign_rollup(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Impression, click and click-to-basket counts per tenant, campaign, day and metric."""
    return rollup_facts(campaign_facts(table(spark, data_dir, "ad_events"), window), "day")


def hourly_campaign_rollup(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """The daily rollup split by UTC hour."""
    return rollup_facts(campaign_facts(table(spark, data_dir, "ad_events"), window), "hour")


def daily_reach(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Distinct users impressed, clicking and converting per campaign and day."""
    ev = table(spark, data_dir, "ad_events")
    base = ev.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull()
                    & F.col("ts").isNotNull())
    kinds = (base.where(F.col("event_type").isin(AD_IMPRESSION, AD_CLICK))
             .select("tenant_id", "campaign_id", utc_date("ts").alias("reach_date"),
                     F.col("event_type").alias("kind"), "user_id"))
    conv = (_campaign_clicks(ev, window).where(F.col("converted") & F.col("user_id").isNotNull())
            .select("tenant_id", "campaign_id", utc_date("ts").alias("reach_date"),
                    F.lit("CONVERTED").alias("kind"), "user_id"))
    users = kinds.unionByName(conv).distinct()
    return users.groupBy("tenant_id", "campaign_id", "reach_date").agg(
        F.count_if(F.col("kind") == AD_IMPRESSION).alias("impressed_users"),
        F.count_if(F.col("kind") == AD_CLICK).alias("clicking_users"),
        F.count_if(F.col("kind") == "CONVERTED").alias("converting_users"))


def tenant_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and day: events by type, unrecognised types, distinct users and sessions."""
    ev = table(spark, data_dir, "ad_events").where(F.col("ts").isNotNull())
    ev = one_per_event(ev.withColumn("event_date", utc_date("ts")), "tenant_id", "event_date",
                       "event_type", "user_id", "session_id")
    t = F.col("event_type")
    known = t.isin(AD_IMPRESSION, AD_CLICK, PRODUCT_VIEW, ADD_TO_CART)
    return ev.groupBy("tenant_id", "event_date").agg(
        F.count_if(t == AD_IMPRESSION).alias("impressions"),
        F.count_if(t == AD_CLICK).alias("clicks"),
        F.count_if(t == PRODUCT_VIEW).alias("product_views"),
        F.count_if(t == ADD_TO_CART).alias("carts"),
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other_events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_id", "session_id").alias("sessions"))


def context_device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks per campaign and the device named in the event context."""
    ev = (table(spark, data_dir, "ad_events")
          .where(F.col("campaign_id").isNotNull() & F.col("event_type").isin(AD_IMPRESSION, AD_CLICK))
          .withColumn("device", F.try_element_at("context", F.lit("device"))))
    ev = one_per_event(ev, "tenant_id", "campaign_id", "device", "event_type")
    return ev.groupBy("tenant_id", "campaign_id", "device").agg(
        F.count_if(F.col("event_type") == AD_IMPRESSION).alias("impressions"),
        F.count_if(F.col("event_type") == AD_CLICK).alias("clicks"))


def campaign_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users saw each campaign's ads once, twice and so on."""
    ev = table(spark, data_dir, "ad_events").where(
        (F.col("event_type") == AD_IMPRESSION) & F.col("campaign_id").isNotNull()
        & F.col("user_id").isNotNull())
    per_user = (ev.groupBy("tenant_id", "campaign_id", "user_id")
                .agg(F.count_distinct("event_id").alias("frequency")))
    return per_user.groupBy("tenant_id", "campaign_id", "frequency").agg(
        F.count(F.lit(1)).alias("users"))


def cross_campaign_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant, how many users clicked ads of one, two, three or more campaigns."""
    ev = table(spark, data_dir, "ad_events").where(
        (F.col("event_type") == AD_CLICK) & F.col("campaign_id").isNotNull()
        & F.col("user_id").isNotNull())
    per_user = ev.groupBy("tenant_id", "user_id").agg(
        F.count_distinct("campaign_id").alias("campaigns"))
    return per_user.groupBy("tenant_id", "campaigns").agg(F.count(F.lit(1)).alias("users"))


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of a tenant's campaigns, how many users saw ads of both.

    ``overlap`` is the share of these users among all who saw either. Campaigns
    with much in common compete for one audience.
    """
    seen = table(spark, data_dir, "ad_events").where(
        (F.col("event_type") == AD_IMPRESSION) & F.col("campaign_id").isNotNull()
        & F.col("user_id").isNotNull()).select("tenant_id", "campaign_id", "user_id")
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    return shared_members(seen, ["tenant_id"], "campaign_id", "user_id").select(
        "tenant_id", F.col("group_a").alias("campaign_a"), F.col("group_b").alias("campaign_b"),
        F.col("size_a").alias("users_a"), F.col("size_b").alias("users_b"),
        F.col("shared").alias("shared_users"), (F.col("shared") / either).alias("overlap"))


def campaign_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each tenant's top campaigns by clicks per day."""
    ev = table(spark, data_dir, "ad_events").where(
        (F.col("event_type") == AD_CLICK) & F.col("campaign_id").isNotNull() & F.col("ts").isNotNull())
    counts = (ev.groupBy("tenant_id", utc_date("ts").alias("click_date"), "campaign_id")
              .agg(F.count_distinct("event_id").alias("clicks")))
    ranked = top_k(counts, ["tenant_id", "click_date"],
                   [F.col("clicks").desc(), F.col("campaign_id").asc()], k)
    return ranked.select("tenant_id", "click_date", F.col("rank").cast("int"), "campaign_id", "clicks")


def approx_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users who saw and who clicked each campaign's ads (HyperLogLog++)."""
    ev = table(spark, data_dir, "ad_events").where(
        F.col("event_type").isin(AD_IMPRESSION, AD_CLICK) & F.col("campaign_id").isNotNull()
        & F.col("user_id").isNotNull())
    t = F.col("event_type")
    return ev.groupBy("tenant_id", "campaign_id").agg(
        F.approx_count_distinct(F.when(t == AD_IMPRESSION, F.col("user_id")), rsd)
        .alias("approx_impressed_users"),
        F.approx_count_distinct(F.when(t == AD_CLICK, F.col("user_id")), rsd)
        .alias("approx_clicking_users"))
