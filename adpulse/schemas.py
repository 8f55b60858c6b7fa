"""Explicit schemas for every table and payload. Nothing is inferred."""

from pyspark.sql.types import (DateType, LongType, MapType, StringType, StructField, StructType,
                               TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STR = StringType()

AD_EVENTS = _struct(
    ("event_id", LongType()), ("tenant_id", STR), ("campaign_id", STR), ("user_id", STR),
    ("session_id", STR), ("product_id", STR), ("ts", TimestampType()), ("event_type", STR),
    ("context", MapType(STR, STR)), ("feed", STR), ("ingested_at", TimestampType()),
    ("basket_value_cents", LongType()))

LOG_RECORDS = _struct(
    ("seq", LongType()), ("stream", STR), ("partition_key", STR),
    ("arrival_ts", TimestampType()), ("payload", STR))

METRIC_INCREMENTS = _struct(
    ("batch_id", LongType()), ("emitted_at", TimestampType()), ("tenant_id", STR),
    ("campaign_id", STR), ("metric_date", DateType()), ("metric_type", STR), ("value", LongType()))

METRIC_REQUESTS = _struct(
    ("request_id", LongType()), ("received_at", TimestampType()), ("tenant_id", STR),
    ("campaign_id", STR), ("metric", STR), ("start_date", STR), ("end_date", STR))

CAMPAIGNS = _struct(
    ("tenant_id", STR), ("campaign_id", STR), ("campaign_name", STR), ("channel", STR),
    ("start_date", DateType()), ("end_date", DateType()), ("daily_budget_cents", LongType()))

AD_SPEND = _struct(
    ("tenant_id", STR), ("campaign_id", STR), ("spend_date", DateType()), ("spend_cents", LongType()))

TABLES = {
    "ad_events": AD_EVENTS,
    "log_records": LOG_RECORDS,
    "metric_increments": METRIC_INCREMENTS,
    "metric_requests": METRIC_REQUESTS,
    "campaigns": CAMPAIGNS,
    "ad_spend": AD_SPEND,
}

# Hot metrics table: one value per tenant, campaign, day and metric.
HOT_METRICS = _struct(
    ("tenant_id", STR), ("campaign_id", STR), ("metric_date", DateType()),
    ("metric_type", STR), ("value", LongType()))

# Typed session event decoded from a clickstream payload.
SESSION_EVENT = _struct(("seq", LongType()), ("user_id", STR), ("event_type", STR),
                        ("ts", TimestampType()))

# Per-user session summary.
SESSION_SUMMARY = _struct(
    ("user_id", STR), ("session_start", TimestampType()), ("session_end", TimestampType()),
    ("view_count", LongType()), ("click_count", LongType()))

# Archive adds the UTC day and two-digit hour used as partition folders.
ARCHIVE = StructType(AD_EVENTS.fields + [StructField("dt", DateType(), True),
                                         StructField("hour", STR, True)])

QUARANTINE = _struct(("seq", LongType()), ("stream", STR), ("payload", STR), ("reason", STR))

__all__ = ["AD_EVENTS", "LOG_RECORDS", "METRIC_INCREMENTS", "METRIC_REQUESTS", "CAMPAIGNS",
           "AD_SPEND", "TABLES", "HOT_METRICS", "SESSION_EVENT", "SESSION_SUMMARY", "ARCHIVE",
           "QUARANTINE"]
