"""Event vocabularies and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ad event types, matched as exact text.
AD_IMPRESSION = "AD_IMPRESSION"
AD_CLICK = "AD_CLICK"
ADD_TO_CART = "ADD_TO_CART"
PRODUCT_VIEW = "PRODUCT_VIEW"

# Metric names stored in the hot table.
METRIC_TYPES = ("impressions", "clicks", "click_to_basket")

# Query endpoint name -> hot table metric name.
METRIC_BY_ENDPOINT = {"clicks": "clicks", "impressions": "impressions",
                      "clickToBasket": "click_to_basket"}


def event_class(event_type: Column | str) -> Column:
    """'view', 'click' or 'other' by whole-string, case-insensitive match.

    No trimming: ' view' is 'other'. A null type is 'other'.
    """
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    low = F.lower(c)
    return (F.when(low == F.lit("view"), F.lit("view"))
            .when(low == F.lit("click"), F.lit("click"))
            .otherwise(F.lit("other")))
