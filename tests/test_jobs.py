"""Approximate reports against exact answers, exports, views and the dashboard refresh."""

from __future__ import annotations

import contextlib
import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from clickmart.operators import reports, traffic
from clickmart.operators.attribution import top_leads
from clickmart.plans import attribution, dashboard
from clickmart.plans import traffic as traffic_jobs
from clickmart.sources import read_inputs, read_table
from tests.helpers import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_unique_visitors_within_five_percent(spark, data_dir):
    exact = {r.visit_date: r for r in traffic_jobs.daily_unique_visitors(spark, data_dir).collect()}
    approx = {r.visit_date: r for r in traffic_jobs.approx_daily_unique_visitors(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for day, e in exact.items():
        a = approx[day]
        assert a.sessions == e.sessions
        for col in ("unique_visitors", "paid_unique_visitors"):
            if getattr(e, col) == 0:
                assert getattr(a, col) == 0
            assert abs(getattr(a, col) - getattr(e, col)) <= 0.05 * getattr(e, col)


def _quantile_ok(values: list, q: float, v) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    above = sum(1 for x in values if x > v)
    return v in values and below <= (q + 0.01) * n and above <= (1 - q + 0.01) * n


def test_approx_quantiles_meet_rank_bounds(spark, data_dir):
    lags = reports.purchase_lags(attribution.attributed_leads(spark, data_dir)).select(
        F.col("utm_source"), "lag", "amount"
    )
    by_channel: dict[str, list] = {}
    amounts: dict[str, list] = {}
    for r in lags.collect():
        ch = r.utm_source if r.utm_source in ("vk", "yandex") else "other_adv_campaign"
        by_channel.setdefault(ch, []).append(r.lag)
        if r.amount is not None:
            amounts.setdefault(ch, []).append(r.amount)
    for r in attribution.approx_purchase_lag_quantiles(spark, data_dir).collect():
        assert r.purchases == len(by_channel[r.channel])
        assert _quantile_ok(by_channel[r.channel], 0.5, r.lag_p50)
        assert _quantile_ok(by_channel[r.channel], 0.9, r.lag_p90)
    for r in attribution.approx_lead_amount_quantiles(spark, data_dir).collect():
        vals = amounts[r.channel]
        assert r.purchases == len(vals)
        for q, v in ((0.25, r.amount_p25), (0.5, r.amount_p50), (0.75, r.amount_p75), (0.9, r.amount_p90)):
            assert _quantile_ok(vals, q, v)


def test_frequent_campaigns_bounds(spark, data_dir):
    paid = read_table(spark, data_dir, "sessions").filter("medium IS NOT NULL AND medium <> 'organic'")
    counts = {tuple(r[:3]): r[3] for r in paid.groupBy("source", "medium", "campaign").count().collect()}
    total = sum(counts.values())
    got = {tuple(r[:3]): r.sessions_est for r in traffic_jobs.approx_top_campaigns(spark, data_dir).collect()}
    for triple, c in counts.items():
        if c >= 0.01 * total:
            assert triple in got
        if c < 0.005 * total:
            assert triple not in got
    for triple, est in got.items():
        assert abs(est - counts[triple]) <= 0.005 * total


def test_top_attributed_leads_csv(spark, data_dir, tmp_path):
    path = str(tmp_path / "top_leads.csv")
    top = dashboard.top_attributed_leads(spark, data_dir, csv_path=path)
    rows = top.collect()
    with open(path, newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == top.columns
    assert len(lines) == len(rows) + 1
    for written, row in zip(lines[1:], rows):
        assert written[0] == (row.visitor_id or "")
        expected_time = row.visit_date.strftime("%Y-%m-%d %H:%M:%S.") + f"{row.visit_date.microsecond // 1000:03d}"
        assert written[1] == expected_time
        assert written[7] == ("" if row.amount is None else str(row.amount))


def test_top_campaign_days_csv(spark, data_dir, tmp_path):
    path = str(tmp_path / "top_days.csv")
    top = dashboard.top_campaign_days(spark, data_dir, csv_path=path)
    with open(path, newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == [
        "visit_date", "visitors_count", "utm_source", "utm_medium", "utm_campaign",
        "total_cost", "leads_count", "purchases_count", "revenue",
    ]
    assert [line[8] for line in lines[1:]] == ["" if r.revenue is None else str(r.revenue) for r in top.collect()]


def test_lead_keyed_views_republish(spark, data_dir):
    first = rows_of(dashboard.top_campaign_days_lead_keyed(spark, data_dir))
    second = rows_of(dashboard.top_campaign_days_lead_keyed(spark, data_dir))
    assert first == second
    for view in ("paid_visits", "step_2", "vk_date_spent", "ya_date_spent"):
        assert spark.catalog.tableExists(view)


def test_dashboard_refresh_outputs_agree(spark, data_dir, tmp_path):
    stored = dashboard.refresh_dashboard(spark, data_dir, str(tmp_path / "dash"))
    mart = dashboard.campaign_daily(spark, data_dir)
    assert sorted(rows_of(stored["campaign_daily"]), key=repr) == sorted(rows_of(mart), key=repr)
    for view in ("paid_visits", "step_2", "vk_date_spent", "ya_date_spent", "step_3", "visits_by_source",
                 "gr_1_2", "gr_2_1", "gr_2_2", "gr_3_6", "gr_3_7", "gr_4_4"):
        assert spark.catalog.tableExists(view)
    assert spark.table("gr_4_1").count() == 18
    assert sorted(rows_of(stored["funnel_by_channel"])) == sorted(rows_of(dashboard.funnel_by_channel(spark, data_dir)))
    assert rows_of(stored["campaign_roi"]) == rows_of(dashboard.campaign_roi(spark, data_dir))
    assert rows_of(stored["kpi_summary"]) == rows_of(dashboard.kpi_summary(spark, data_dir))
    # A second refresh replaces views and the KPI table instead of failing.
    dashboard.refresh_dashboard(spark, data_dir, str(tmp_path / "dash2"))
    assert spark.table("gr_4_1").count() == 18


def test_views_equal_the_reports_and_see_added_files(spark, data_dir, tmp_path):
    tables = ("sessions", "leads", "vk_ads", "ya_ads")
    for name in tables:
        read_table(spark, data_dir, name).sample(0.5, seed=3).write.parquet(f"{tmp_path}/{name}.parquet")
    dashboard.publish_dashboard_views(spark, str(tmp_path))
    before = spark.table("step_3").count()
    for name in tables:
        read_table(spark, data_dir, name).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    folder, inputs = str(tmp_path), read_inputs(spark, str(tmp_path))
    expected = {
        "paid_visits": attribution.last_paid_touch(spark, folder), "step_2": attribution.attributed_leads(spark, folder),
        "vk_date_spent": dashboard.daily_spend_vk(spark, folder), "ya_date_spent": dashboard.daily_spend_yandex(spark, folder),
        "step_3": dashboard.campaign_daily(spark, folder), "visits_by_source": traffic.daily_visits_wide(inputs.sessions),
        "gr_1_2": dashboard.funnel_by_channel(spark, folder), "gr_2_1": dashboard.leads_by_channel(spark, folder),
        "gr_2_2": dashboard.purchases_by_channel(spark, folder), "gr_3_6": dashboard.spend_by_source(spark, folder),
        "gr_3_7": dashboard.revenue_by_channel(spark, folder), "gr_4_4": attribution.purchase_lag_histogram(spark, folder),
    }
    for name, report in expected.items():
        view = spark.table(name)
        assert view.columns == report.columns and sorted(rows_of(view), key=repr) == sorted(rows_of(report), key=repr), name
    assert spark.table("step_3").count() > before


def test_results_do_not_depend_on_input_partitioning(spark, data_dir):
    inputs = read_inputs(spark, data_dir)
    base = sorted(rows_of(dashboard.build_mart(inputs)), key=repr)
    shuffled = type(inputs)(
        sessions=inputs.sessions.repartition(13, "campaign"),
        leads=inputs.leads.repartition(5),
        vk_ads=inputs.vk_ads.repartition(3),
        ya_ads=inputs.ya_ads.repartition(7),
    )
    assert sorted(rows_of(dashboard.build_mart(shuffled)), key=repr) == base


def test_mart_invariants(spark, data_dir):
    mart = dashboard.campaign_daily(spark, data_dir)
    assert mart.filter("purchases_count > leads_count OR leads_count > visitors_count").count() == 0
    credited = attribution.attributed_leads(spark, data_dir)
    assert mart.agg(F.sum("revenue")).first()[0] == credited.agg(F.sum("amount")).first()[0]
    last = traffic.cumulative_visits(traffic.daily_visits_wide(read_table(spark, data_dir, "sessions"))).collect()[-1]
    wide = traffic.daily_visits_wide(read_table(spark, data_dir, "sessions")).agg(F.sum("vk_visits")).first()[0]
    assert last.total_vk == wide


def _session_scans(df) -> int:
    """How often the executed plan of a collected DataFrame reads the session log."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    final = out.getvalue().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final
    return sum("FileScan" in line and "/sessions.parquet" in line for line in final.splitlines())


def test_marts_read_the_session_log_as_often_as_needed(spark, data_dir):
    once = dashboard.campaign_daily(spark, data_dir)
    once.collect()
    assert _session_scans(once) == 1
    # Once for the latest instants and once for the sessions at them.
    twice = dashboard.campaign_daily_lead_keyed(spark, data_dir)
    twice.collect()
    assert _session_scans(twice) == 2


def test_lead_keyed_mart_sums_the_listed_pairs(spark, data_dir):
    mart = dashboard.campaign_daily_lead_keyed(spark, data_dir).filter("utm_medium IS NOT NULL")
    pairs = attribution.attributed_leads_with_ties(spark, data_dir).filter("utm_medium IS NOT NULL")
    listed = pairs.groupBy("utm_source", "utm_medium", "utm_campaign", F.to_date("visit_date")).agg(
        F.count(F.lit(1)), F.count("lead_id"), F.count(F.when(F.col("status_id") == 142, F.col("lead_id"))), F.sum("amount")
    )
    got = mart.select(
        "utm_source", "utm_medium", "utm_campaign", "visit_date",
        "visitors_count", "leads_count", "purchases_count", "revenue",
    )
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(listed), key=repr)


def test_top_leads_equal_the_top_of_all_pairs(spark, data_dir, tmp_path):
    pairs = attribution.attributed_leads_with_ties(spark, data_dir)
    top = dashboard.top_attributed_leads(spark, data_dir, csv_path=str(tmp_path / "top.csv"))
    assert rows_of(top) == rows_of(top_leads(pairs, 10))
