"""Physical plan checks: pushdown, pruning, and no Python in batch jobs."""

import contextlib
import datetime as dt
import io

import pytest

from adpulse.plans import attribution, cold, hot, requests, rollups

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_range_reaches_the_scan(spark, sf0001):
    plan = _plan(cold.cold_clicks(spark, sf0001, start="2026-04-01", end="2026-04-30"))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "ReadSchema: struct<tenant_id:string,campaign_id:string,user_id:string,ts:timestamp" \
           ",event_type:string>" in plan


@pytest.mark.parametrize("job", [
                                 attribution.click_to_basket, attribution.impression_to_click,
                                 rollups.daily_campaign_rollup, hot.hot_cold_reconciliation,
                                 requests.answer_metric_requests])
def test_batch_jobs_stay_in_the_jvm(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [
                                 
                                 rollups.campaign_audience_overlap])
def test_one_scan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001)).split("\n\n")[0]
    assert plan.count("Scan parquet") == 1
