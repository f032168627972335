"""Scalar column helpers on boundary cases, and operators on empty or NULL-heavy input."""

from __future__ import annotations

import datetime as dt

import pytest

from clickmart.functions import calendar_lag, campaign_label, iso_week, rounded_ratio
from clickmart.operators import kpis, touches
from clickmart.plans.dashboard import build_mart
from clickmart.sources import MarketingInputs
from tests.fixtures import ads_df, leads_df, sessions_df


@pytest.mark.parametrize(
    "n, d, places, expected",
    [
        (201, 200, 2, 1.01),
        (49999, 10000000, 2, 0.0),
        (5, 2, 0, 3.0),
        (-5, 2, 0, -3.0),
        (5, -2, 0, -3.0),
        (1, 3, 2, 0.33),
        (2, 3, 2, 0.67),
        (7, 0, 2, None),
        (None, 3, 2, None),
        (9_000_000_000_000_000, 7, 2, 1_285_714_285_714_285.75),
    ],
)
def test_rounded_ratio(spark, n, d, places, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    got = df.select(rounded_ratio("n", "d", places).alias("r")).first().r
    assert got == expected


@pytest.mark.parametrize(
    "day, expected",
    [("2021-01-03", "2020-53"), ("2024-12-30", "2025-01"), ("2026-01-01", "2026-01"), (None, None)],
)
def test_iso_week(spark, day, expected):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(day) if day else None,)], "t timestamp_ntz")
    assert df.select(iso_week("t").alias("w")).first().w == expected


@pytest.mark.parametrize(
    "a, b, lag",
    [
        ("2023-07-01", "2023-07-31", 30),
        ("2023-07-01", "2023-08-01", 30),
        ("2023-01-31", "2023-03-01", 31),
        ("2024-02-29", "2024-03-01", 1),
        ("2023-12-15", "2024-01-14", 30),
        ("2023-06-04", "2023-06-04", 0),
    ],
)
def test_calendar_lag(spark, a, b, lag):
    df = spark.createDataFrame([(dt.date.fromisoformat(a), dt.date.fromisoformat(b))], "a date, b date")
    assert df.select(calendar_lag("a", "b").alias("l")).first().l == lag


def test_campaign_label_keeps_slashes(spark):
    df = spark.createDataFrame([("a", None, "c")], "utm_source string, utm_medium string, utm_campaign string")
    assert df.select(campaign_label().alias("x")).first().x == "a//c"


def test_null_visitors_form_one_touch_with_no_visitors(spark):
    sessions = sessions_df(
        spark, [(None, "2023-06-01 10:00:00", "vk", "cpc", "x"), (None, "2023-06-02 10:00:00", "vk", "cpc", "x")]
    )
    assert touches.last_paid_touch(sessions).count() == 1
    mart = build_mart(MarketingInputs(sessions, leads_df(spark, []), ads_df(spark, []), ads_df(spark, [])))
    assert [(r.visitors_count, r.leads_count) for r in mart.collect()] == [(0, 0)]


def test_undated_paid_visit_wins_and_credits_nothing(spark):
    sessions = sessions_df(spark, [("v", "2023-06-01 10:00:00", "vk", "cpc", "x"), ("v", None, "yandex", "cpc", "x")])
    leads = leads_df(spark, [("v", "1", "2023-06-05 10:00:00", 100, "won", 142)])
    touch = touches.last_paid_touch(sessions).first()
    assert touch.visit_date is None and touch.source == "yandex"
    mart = build_mart(MarketingInputs(sessions, leads, ads_df(spark, []), ads_df(spark, [])))
    assert [(r.visit_date, r.leads_count) for r in mart.collect()] == [(None, 0)]


def test_null_source_loses_a_tie(spark):
    sessions = sessions_df(spark, [("v", "2023-06-01 10:00:00", None, "cpc", "x"), ("v", "2023-06-01 10:00:00", "vk", "cpc", "x")])
    assert touches.last_paid_touch(sessions).first().source == "vk"


def test_kpis_on_empty_inputs(spark):
    empty = MarketingInputs(sessions_df(spark, []), leads_df(spark, []), ads_df(spark, []), ads_df(spark, []))
    rows = kpis.kpi_summary(build_mart(empty), empty.sessions).collect()
    assert len(rows) == 18
    assert rows[0].value == 0.0
    assert all(r.value is None for r in rows[1:])


def test_no_python_in_the_core_plans(spark):
    empty = MarketingInputs(sessions_df(spark, []), leads_df(spark, []), ads_df(spark, []), ads_df(spark, []))
    plan = build_mart(empty)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
