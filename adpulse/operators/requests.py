"""Metric requests: validation, routing and answers, one row per request."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.events import METRIC_BY_ENDPOINT
from adpulse.functions.time import strict_iso_date, utc_date
from adpulse.operators.metrics import MAX_DATE, MIN_DATE, activity_intervals, user_activity, users_in_ranges

ENDPOINTS = tuple(METRIC_BY_ENDPOINT)
CAMPAIGN_KEY = ["tenant_id", "campaign_id"]


def validate_requests(requests: DataFrame, max_days: int | None = None) -> DataFrame:
    """Add parsed ``start``/``end`` dates and the first ``error`` that applies.

    missing_tenant, blank_campaign (empty after trimming spaces),
    unknown_metric (not exactly clicks, impressions or clickToBasket),
    bad_date (a present bound, empty text included, that is not a real
    yyyy-MM-dd date), start_after_end. A padded or unknown campaign is valid.
    """
    parsed = (requests.withColumn("start", strict_iso_date(F.col("start_date")))
              .withColumn("end", strict_iso_date(F.col("end_date"))))
    start, end = F.col("start"), F.col("end")
    bad_date = ((F.col("start_date").isNotNull() & start.isNull())
                | (F.col("end_date").isNotNull() & end.isNull()))
    error = (F.when(F.col("tenant_id").isNull(), F.lit("missing_tenant"))
             .when(F.trim(F.col("campaign_id")) == F.lit(""), F.lit("blank_campaign"))
             .when(~F.col("metric").isin(*ENDPOINTS), F.lit("unknown_metric"))
             .when(bad_date, F.lit("bad_date"))
             .when(start > end, F.lit("start_after_end")))
    if max_days is not None:
        error = error.when(F.datediff(end, start) + 1 > max_days, F.lit("span_too_long"))
    return parsed.withColumn("error", error)


def route_requests(validated: DataFrame, days: int = 30) -> DataFrame:
    """Add ``today`` (UTC date of arrival), ``tier_end_date`` and ``tier_span``.

    tier_end_date: hot when end is absent or today - end <= days (future ends
    included). tier_span: hot when tier_end_date is hot and start is present
    and today - start <= days. Both null for invalid requests.
    """
    today = utc_date(F.col("received_at"))
    valid = F.col("error").isNull()
    end_hot = F.col("end").isNull() | (F.datediff(F.col("today"), F.col("end")) <= days)
    span_hot = end_hot & F.col("start").isNotNull() & (
        F.datediff(F.col("today"), F.col("start")) <= days)
    return (validated.withColumn("today", today)
            .withColumn("tier_end_date", F.when(valid, F.when(end_hot, "hot").otherwise("cold")))
            .withColumn("tier_span", F.when(valid, F.when(span_hot, "hot").otherwise("cold"))))


def _asked(routed: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Requests as questions: id, campaign, hot table metric and closed date range."""
    metric_map = F.create_map(*[F.lit(x) for pair in METRIC_BY_ENDPOINT.items() for x in pair])
    return routed.select("request_id", *CAMPAIGN_KEY, F.element_at(metric_map, F.col("metric")).alias("metric_type"),
                         F.coalesce(lo, F.expr(MIN_DATE)).alias("lo"), F.coalesce(hi, F.expr(MAX_DATE)).alias("hi"))


def days_asked(requests: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The first and last day that valid requests ask for; None where a request has no bound."""
    valid = validate_requests(requests).where("error IS NULL")
    row = valid.agg(F.when(F.count_if(F.col("start").isNull()) == 0, F.min("start")).alias("lo"),
                    F.when(F.count_if(F.col("end").isNull()) == 0, F.max("end")).alias("hi")).first()
    return row["lo"], row["hi"]


def activity_asked(requests: DataFrame, events: DataFrame, window: str | int = "30 minutes") -> DataFrame:
    """Active days of the users of requested campaigns, from the days asked for."""
    start, end = days_asked(requests)
    campaigns = validate_requests(requests).where("error IS NULL").select(*CAMPAIGN_KEY).distinct()
    return user_activity(events.join(campaigns, CAMPAIGN_KEY, "left_semi"), start, end, window)


def count_customers(asked: DataFrame, activity: DataFrame) -> DataFrame:
    """(request_id, users): distinct users active in each question's range; no row for none.

    Equal questions are answered once.
    """
    keys = [*CAMPAIGN_KEY, "metric_type"]
    question = [*keys, "lo", "hi"]
    wanted = asked.select(*question).distinct().withColumn("question", F.struct(*question))
    activity = activity.join(asked.select(*keys).distinct(), keys, "left_semi")
    answers = users_in_ranges(wanted, activity_intervals(activity, keys), keys, "question")
    return asked.join(answers.select("question.*", F.col("value").alias("users")), question).select("request_id", "users")


def answer_customers(requests: DataFrame, activity: DataFrame) -> DataFrame:
    """Every request with its number of distinct customers, whatever its range.

    ``activity`` has active days as :func:`user_activity` gives them. Invalid
    requests keep their error and have no number.
    """
    valid = validate_requests(requests)
    users = count_customers(_asked(valid.where("error IS NULL"), F.col("start"), F.col("end")), activity)
    return valid.join(users, "request_id", "left").select(
        "request_id", F.when(F.col("error").isNull(), F.coalesce("users", F.lit(0))).alias("customers"), "error")


def answer_requests(requests: DataFrame, hot: DataFrame, events: DataFrame, days: int = 30,
                    window: str | int = "30 minutes", policy: str = "end_date") -> DataFrame:
    """Validate, route by ``policy`` and answer every request with one count.

    hot: events summed from the hot table for the request's tenant, campaign
    and metric, dated in range and not before today - days. cold: distinct
    users with the metric's action dated in range, from raw events. Invalid
    requests keep their error and get null tier, measure and value. The policies
    are those of :func:`route_requests`: 'end_date' and 'span'.
    """
    routed = route_requests(validate_requests(requests), days)
    tier = F.col(f"tier_{policy}")
    first_hot_day = F.date_sub("today", days)
    recent = _asked(routed.where(tier == "hot"), F.greatest(F.col("start"), first_hot_day), F.col("end")).alias("q")
    cond = [F.col(f"q.{k}") == F.col(f"h.{k}") for k in (*CAMPAIGN_KEY, "metric_type")]
    events_counted = (recent.join(hot.alias("h"), [*cond, F.col("h.metric_date").between(F.col("q.lo"), F.col("q.hi"))])
                      .groupBy("q.request_id").agg(F.sum("h.value").cast("long").alias("events")))

    old = requests.join(routed.where(tier == "cold").select("request_id"), "request_id", "left_semi")
    users_counted = count_customers(_asked(routed.where(tier == "cold"), F.col("start"), F.col("end")),
                                    activity_asked(old, events, window))
    return (routed.join(events_counted, "request_id", "left").join(users_counted, "request_id", "left")
            .select("request_id", tier.alias("tier"),
                    F.when(tier == "hot", F.lit("events")).when(tier == "cold", F.lit("users")).alias("measure"),
                    F.when(tier.isNotNull(), F.coalesce("events", "users", F.lit(0))).alias("value"), "error"))
