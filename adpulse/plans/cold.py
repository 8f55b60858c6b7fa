"""Cold-path jobs (distinct users from raw events) and campaign-wide routed answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.metrics import cold_metric, merge_increments, routed_metric
from adpulse.plans._common import AS_OF, WINDOW, table


def _cold(metric_type: str):
    def job(spark: SparkSession, data_dir: str, start=None, end=None,
            window: str = WINDOW) -> DataFrame:
        return cold_metric(table(spark, data_dir, "ad_events"), metric_type, start, end, window)
    job.__name__ = f"cold_{metric_type}"
    job.__doc__ = (f"Distinct users per campaign with {metric_type} in an optional date range, "
                   "from raw events.")
    return job


cold_clicks = _cold("clicks")
cold_impressions = _cold("impressions")
cold_click_to_basket = _cold("click_to_basket")


def _routed(metric_type: str):
    def job(spark: SparkSession, data_dir: str, start=None, end=None, as_of: str = AS_OF,
            days: int = 30, window: str = WINDOW) -> DataFrame:
        return routed_metric(table(spark, data_dir, "campaigns"),
                             merge_increments(table(spark, data_dir, "metric_increments")),
                             table(spark, data_dir, "ad_events"), metric_type, start, end,
                             as_of, days, window)
    job.__name__ = f"routed_{metric_type}"
    job.__doc__ = (f"The {metric_type} answer for every campaign from the hot table when the range "
                   "ends within ``days`` of ``as_of``, else from raw events.")
    return job


routed_clicks = _routed("clicks")
routed_impressions = _routed("impressions")
routed_click_to_basket = _routed("click_to_basket")
