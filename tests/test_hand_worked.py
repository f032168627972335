"""Operators on the hand-built inputs of tests.fixtures, against hand-worked answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickmart.operators import attribution as attr
from clickmart.operators import kpis, mart, reports, spend, touches
from clickmart.plans import dashboard
from clickmart.plans.dashboard import build_lead_keyed_mart, build_mart
from clickmart.sources.schemas import AD_SPEND, SESSIONS
from tests.fixtures import hand_inputs, leads_df, sessions_df

D = dt.date


@pytest.fixture(scope="module")
def inputs(spark):
    return hand_inputs(spark)


@pytest.fixture(scope="module")
def daily(inputs):
    return build_mart(inputs)


def test_last_paid_touch_one_per_visitor(inputs):
    rows = {r.visitor_id: r for r in touches.last_paid_touch(inputs.sessions).collect()}
    assert sorted(rows) == ["a", "b", "c", "d", "f"]
    assert rows["a"].visit_date.date() == D(2023, 6, 2) and rows["a"].source == "yandex"
    assert rows["c"].visit_date.date() == D(2023, 6, 5)
    assert rows["d"].source == "vk"


def test_ties_return_every_session_at_the_instant(inputs):
    rows = touches.last_paid_touch_with_ties(inputs.sessions).collect()
    assert len(rows) == 7
    assert sum(1 for r in rows if r.visitor_id == "d") == 3


def test_attributed_leads_order(inputs):
    credited = attr.attributed_leads(touches.last_paid_touch(inputs.sessions), inputs.leads)
    ordered = credited.orderBy(credited.amount.desc_nulls_last(), "visit_date", "utm_source")
    assert [r.lead_id for r in ordered.collect()] == ["1", "4", "2"]


def test_tied_leads_repeat(inputs):
    tied = attr.attributed_leads_with_ties(touches.last_paid_touch_with_ties(inputs.sessions), inputs.leads)
    rows = tied.collect()
    assert len(rows) == 5
    assert sum(1 for r in rows if r.lead_id == "4") == 3
    assert len(attr.top_leads(tied, 10).collect()) == 5


def test_campaign_daily(daily):
    got = [tuple(r) for r in daily.collect()]
    expected = sorted(
        [
            ("yandex", "cpc", "x", D(2023, 6, 2), 3, 160, 2, 1, 1200),
            ("vk", "cpc", "y", D(2023, 6, 4), 1, None, 1, 1, 300),
            ("vk", "cpc", "x", D(2023, 6, 5), 1, 50, 0, 0, None),
            (None, "cpc", "x", D(2023, 6, 7), 1, None, 0, 0, None),
        ],
        key=repr,
    )
    assert sorted(got, key=repr) == expected


def test_lead_keyed_mart(inputs):
    rows = build_lead_keyed_mart(inputs).collect()
    assert len(rows) == 7
    yx = [r for r in rows if r.utm_source == "yandex" and r.utm_campaign == "x"]
    assert len(yx) == 1 and yx[0].visitors_count == 2
    june4 = [r for r in rows if r.visit_date == D(2023, 6, 4)]
    assert len(june4) == 3 and all(r.revenue == 300 for r in june4)
    blank = sorted(r.visit_date for r in rows if r.utm_source is None and r.utm_medium is None)
    assert blank == [D(2023, 6, 2), D(2023, 6, 5), D(2023, 6, 7)]


def test_kpis(inputs, daily):
    values = [r.value for r in kpis.kpi_summary(daily, inputs.sessions).collect()]
    expected = [11, 6, 3, 2, 50, 66.67, 210, 50, 160, 1500, 300, 1200, 35, 70, 105, 614.29, 500, 650]
    assert values == pytest.approx(expected)


def test_campaign_roi(daily):
    rows = [tuple(r) for r in reports.campaign_roi(daily).collect()]
    assert rows == [("yandex/cpc/x", 160, 1200, 53.33, 80.0, 160.0, 650.0)]


def test_purchase_lag_cumulative(inputs):
    credited = attr.attributed_leads(touches.last_paid_touch(inputs.sessions), inputs.leads)
    hist = reports.purchase_lag_histogram(credited)
    assert [tuple(r) for r in reports.purchase_lag_cumulative(hist).collect()] == [(0, 1, 1), (2, 1, 2)]


def test_spend_without_touch_keeps_untouched_spend(inputs):
    vk = spend.daily_spend_vk(inputs.vk_ads)
    ya = spend.daily_spend_yandex(inputs.ya_ads)
    rows = spend.spend_without_touch(vk, ya, touches.last_paid_touch(inputs.sessions)).collect()
    assert [(r.feed, r.day, r.spent) for r in rows] == [("vk", D(2023, 6, 1), 90)]


def test_feed_conflicts(inputs):
    rows = spend.spend_feed_conflicts(
        spend.daily_spend_vk(inputs.vk_ads), spend.daily_spend_yandex(inputs.ya_ads)
    ).collect()
    assert [tuple(r) for r in rows] == [("vk", "cpc", "y", D(2023, 6, 4), 40, 10)]


def test_top_campaign_days_layout(daily):
    top = mart.top_campaign_days(daily, 15)
    assert top.columns[:3] == ["visit_date", "visitors_count", "utm_source"]
    assert [r.revenue for r in top.collect()] == [1200, 300, None, None]


def _brute_force_linear(session_rows, lead_rows):
    """Linear credit by listing every (purchase, earlier paid visit) pair."""
    credit, revenue = {}, {}
    for visitor, _, at, amount, _, status in lead_rows:
        if status != 142 or visitor is None or at is None:
            continue
        earlier = [
            (s, m, c)
            for v, t, s, m, c in session_rows
            if v == visitor and t is not None and t <= at and m is not None and m != "organic"
        ]
        for key in earlier:
            credit[key] = credit.get(key, 0.0) + 1.0 / len(earlier)
            revenue[key] = revenue.get(key, 0.0) + (amount or 0) / len(earlier)
    return {k: (round(credit[k], 9), round(revenue[k], 9)) for k in credit}


def test_linear_credit_matches_pairs_for_a_hot_visitor(spark):
    # Made-up history: visitor 'hot' has most of the visits, repeated rows,
    # visits at the same instant as a purchase, and purchases spread between
    # them, so its rows fall into many range chunks.
    sessions = [("hot", f"2023-06-{1 + i % 20:02d} {i % 24:02d}:00:00", ["vk", "yandex"][i % 2], "cpc", f"c{i % 3}")
                for i in range(120)]
    sessions += sessions[:10]
    sessions += [("hot", "2023-06-10 05:00:00", "google", "organic", None), ("cold", "2023-06-02 01:00:00", "vk", "cpc", "c0")]
    leads = [("hot", str(i), f"2023-06-{2 + i * 3:02d} 05:00:00", 100 * i if i % 2 else None, "won", 142) for i in range(6)]
    leads += [("hot", "x", "2023-06-12 05:00:00", 50, None, 143), ("cold", "y", "2023-06-01 00:00:00", 70, "won", 142)]
    to_ts = lambda rows, k: [tuple(dt.datetime.fromisoformat(v) if j == k else v for j, v in enumerate(r)) for r in rows]
    expected = _brute_force_linear(to_ts(sessions, 1), to_ts(leads, 2))
    got = attr.linear_attribution_by_campaign(sessions_df(spark, sessions), leads_df(spark, leads), chunks=7)
    rows = {(r.source, r.medium, r.campaign): (round(r.credited_purchases, 9), round(r.credited_revenue, 9))
            for r in got.collect()}
    assert rows == expected


def test_content_mart_rolls_up_to_the_campaign_mart(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    keys = ["utm_source", "utm_medium", "utm_campaign", "visit_date"]
    funnel = ["visitors_count", "leads_count", "purchases_count", "revenue"]
    rolled = (
        dashboard.campaign_daily_by_content(spark, data)
        .groupBy(*keys)
        .agg(*[F.sum(c).alias(c) for c in funnel])
    )
    mart_rows = dashboard.campaign_daily(spark, data).select(*keys, *funnel)
    assert rolled.exceptAll(mart_rows).count() == 0
    assert mart_rows.exceptAll(rolled).count() == 0


def test_content_mart_takes_ad_level_cost(spark):
    # Made-up visits and ad spend: visitor 'p' lands from ad 'ad1' and 'q' from 'ad2'
    # of the same campaign and day; 'r' ties on time and tags, so the smaller
    # content wins. Only ad1 has VK spend; ad2 has spend in both feeds.
    at = dt.datetime(2023, 6, 1, 10)
    sessions = spark.createDataFrame(
        [
            ("p", at, None, "vk", "cpc", "x", "ad1"),
            ("q", at, None, "vk", "cpc", "x", "ad2"),
            ("r", at, None, "vk", "cpc", "x", "ad2"),
            ("r", at, None, "vk", "cpc", "x", None),
        ],
        SESSIONS,
    )
    leads = leads_df(spark, [("p", "1", "2023-06-02 00:00:00", 100, "won", 142)])
    day = dt.datetime(2023, 6, 1)
    vk = spark.createDataFrame(
        [(1, 1, "c", "vk", "cpc", "x", "ad1", day, 30), (1, 1, "c", "vk", "cpc", "x", "ad2", day, 5)], AD_SPEND
    )
    ya = spark.createDataFrame([(2, 2, "c", "vk", "cpc", "x", "ad2", day, 7)], AD_SPEND)
    got = mart.campaign_daily_by_content(
        touches.last_paid_ad_touch(sessions), leads, spend.daily_ad_spend_vk(vk), spend.daily_ad_spend_yandex(ya)
    )
    rows = {r.utm_content: (r.visitors_count, r.total_cost, r.leads_count, r.purchases_count, r.revenue) for r in got.collect()}
    assert rows == {"ad1": (1, 30, 1, 1, 100), "ad2": (2, None, 0, 0, None)}


def test_credited_totals_match_listed_pairs(spark):
    # Made-up touches and leads: a NULL visitor, an undated touch, a lead
    # without an id, purchases with and without amounts, a lead before its touch.
    t = dt.datetime(2023, 6, 1, 12)
    touch_rows = [("a", t, "vk", "cpc", "x"), ("b", None, "vk", "cpc", "x"), (None, t, "vk", "cpc", "x"), ("c", t, "ya", "cpc", "y")]
    lead_rows = [
        ("a", "1", "2023-06-02 00:00:00", 100, "won", 142),
        ("a", None, "2023-06-03 00:00:00", None, "won", 142),
        ("a", "3", "2023-05-30 00:00:00", 50, "won", 142),
        ("a", "4", "2023-06-01 12:00:00", None, None, 143),
        ("b", "5", "2023-06-02 00:00:00", 70, "won", 142),
        (None, "6", "2023-06-02 00:00:00", 80, "won", 142),
    ]
    touch_df = spark.createDataFrame(touch_rows, "visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, utm_campaign string")
    got = {r.visitor_id: r for r in attr.credited_totals(touch_df, leads_df(spark, lead_rows)).collect()}
    for visitor, at, *_ in touch_rows:
        pairs = [
            (lid, amount, status)
            for v, lid, created, amount, _, status in lead_rows
            if visitor is not None and v == visitor and at is not None and dt.datetime.fromisoformat(created) >= at
        ]
        row = got[visitor]
        amounts = [a for _, a, _ in pairs if a is not None]
        assert (row._pairs or 0) == len(pairs)
        assert (row._leads or 0) == sum(1 for lid, _, _ in pairs if lid is not None)
        assert (row._purchases or 0) == sum(1 for lid, _, s in pairs if lid is not None and s == 142)
        assert (row._purchase_rows or 0) == sum(1 for _, _, s in pairs if s == 142)
        assert row._revenue == (sum(amounts) if amounts else None)
        assert (row._revenue_values or 0) == len(amounts)
    assert len(got) == len(touch_rows)
