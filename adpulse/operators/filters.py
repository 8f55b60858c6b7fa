"""Row scoping: tenant, campaign and metric filters, and merging producer feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def for_tenant(df: DataFrame, tenant_id: str) -> DataFrame:
    """One tenant's rows; every campaign key and join key includes the tenant."""
    return df.where(F.col("tenant_id") == F.lit(tenant_id))


def for_campaign(df: DataFrame, campaign_id: str, metric_type: str | None = None,
                 event_type: str | None = None) -> DataFrame:
    """Rows of one campaign (exact text) and optionally one metric or event type."""
    cond = F.col("campaign_id") == F.lit(campaign_id)
    if metric_type is not None:
        cond = cond & (F.col("metric_type") == F.lit(metric_type))
    if event_type is not None:
        cond = cond & (F.col("event_type") == F.lit(event_type))
    return df.where(cond)


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union producer feeds by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
