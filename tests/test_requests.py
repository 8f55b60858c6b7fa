"""Answers from the stored table of active days, and what they read."""

import contextlib
import datetime as dt
import io

from adpulse.plans.requests import customer_metric_answers
from adpulse.session import work_path
from adpulse.sources.activity import read_active_days, write_active_days
from adpulse.sources.tables import read_table


def test_customers_from_days_stored_one_after_another(spark, odd):
    events, store = read_table(spark, odd, "ad_events"), work_path(spark, "active-days")
    write_active_days(events, store, end="2026-03-31")
    write_active_days(events, store, start="2026-04-01", end="2026-04-20")
    before = read_active_days(spark, store).count()
    write_active_days(events, store, start="2026-04-20", end="2026-04-20")
    assert read_active_days(spark, store).count() == before
    write_active_days(events, store, start="2026-04-21")
    answers = customer_metric_answers(spark, odd, store)
    want = customer_metric_answers(spark, odd)
    assert sorted(map(str, answers.collect())) == sorted(map(str, want.collect()))
    assert answers.where("customers > 0").count() > 0
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        answers.explain("formatted")
    assert "ad_events" not in plan.getvalue()
