"""Jobs over the metric request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.metrics import date_in_range, merge_increments
from adpulse.operators.requests import (activity_asked, answer_customers, answer_requests, days_asked, route_requests,
                                        validate_requests)
from adpulse.plans._common import WINDOW, table
from adpulse.sources.activity import read_active_days


def validate_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's parsed date bounds and its first validation error."""
    v = validate_requests(table(spark, data_dir, "metric_requests"))
    return v.select("request_id", "start", "end", "error")


def route_metric_requests(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each valid request's tier under the end-date rule and under the span rule."""
    r = route_requests(validate_requests(table(spark, data_dir, "metric_requests")), days)
    return r.select("request_id", "tier_end_date", "tier_span")


def answer_metric_requests(spark: SparkSession, data_dir: str, days: int = 30,
                           window: str = WINDOW) -> DataFrame:
    """Every request validated, routed by its end date and answered with one count."""
    return answer_requests(table(spark, data_dir, "metric_requests"),
                           merge_increments(table(spark, data_dir, "metric_increments")),
                           table(spark, data_dir, "ad_events"), days, window)


def answer_requests_by_span(spark: SparkSession, data_dir: str, days: int = 30, window: str = WINDOW) -> DataFrame:
    """Every request answered from the hot table only if its whole range is recent, else from raw events."""
    return answer_requests(table(spark, data_dir, "metric_requests"),
                           merge_increments(table(spark, data_dir, "metric_increments")),
                           table(spark, data_dir, "ad_events"), days, window, policy="span")


def customer_metric_answers(spark: SparkSession, data_dir: str, store: str | None = None,
                            window: str = WINDOW) -> DataFrame:
    """Every request answered with the number of distinct customers, for recent and old ranges alike.

    ``store`` names a table of active days; then no raw event is read. Without
    it, they come from the raw events of the requested campaigns and days.
    """
    requests = table(spark, data_dir, "metric_requests")
    if store:
        activity = read_active_days(spark, store).where(date_in_range(F.col("day"), *days_asked(requests)))
    else:
        activity = activity_asked(requests, table(spark, data_dir, "ad_events"), window)
    return answer_customers(requests, activity)
