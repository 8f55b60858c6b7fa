"""Campaign facts and their daily and hourly rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.events import AD_CLICK, AD_IMPRESSION
from adpulse.functions.time import utc_date, utc_hour
from adpulse.operators.attribution import CLICK_COLS, clicks_with_conversion

FACT_COLS = ["event_id", "metric_type", "tenant_id", "campaign_id", "user_id", "session_id", "ts"]


def campaign_facts(events: DataFrame, window: str | int = "30 minutes") -> DataFrame:
    """One fact per impression, per click and per converted click.

    Events need a campaign and a time; rows sharing an event_id are one
    event. A converted click gives both a 'clicks' and a 'click_to_basket'
    fact, each carrying the click's id and time.
    """
    base = events.where(F.col("campaign_id").isNotNull() & F.col("ts").isNotNull())
    imps = (base.where(F.col("event_type") == F.lit(AD_IMPRESSION))
            .select(*CLICK_COLS).distinct()
            .withColumn("metric_type", F.lit("impressions")))
    clicks = clicks_with_conversion(
        events, window, clicks=base.where(F.col("event_type") == F.lit(AD_CLICK)).select(*CLICK_COLS))
    click_facts = clicks.withColumn("metric_type", F.explode(
        F.when(F.col("converted"), F.array(F.lit("clicks"), F.lit("click_to_basket")))
        .otherwise(F.array(F.lit("clicks")))))
    return imps.select(*FACT_COLS).unionByName(click_facts.select(*FACT_COLS))


def rollup_facts(facts: DataFrame, grain: str = "day") -> DataFrame:
    """Count facts per tenant, campaign, UTC day (and hour) and metric type."""
    keys = [F.col("tenant_id"), F.col("campaign_id"), utc_date("ts").alias("metric_date")]
    if grain == "hour":
        keys.append(utc_hour("ts").alias("metric_hour"))
    elif grain != "day":
        raise ValueError("grain is 'day' or 'hour'")
    return facts.groupBy(*keys, F.col("metric_type")).agg(F.count(F.lit(1)).alias("value"))
