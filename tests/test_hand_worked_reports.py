"""Every dashboard report on the hand-built inputs, and the mart against plain Python on odd rows."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickmart.operators import attribution, markov, reports, touches, traffic
from clickmart.plans import attribution as attribution_jobs
from clickmart.plans import dashboard
from clickmart.plans import traffic as traffic_jobs
from clickmart.plans.dashboard import build_mart
from clickmart.sources import publish_view, read_inputs, write_csv
from clickmart.sources.sinks import refresh_views
from tests.fixtures import hand_inputs, leads_df, sessions_df


def june(day: int) -> dt.date:
    return dt.date(2023, 6, day)


@pytest.fixture(scope="module")
def inputs(spark):
    return hand_inputs(spark)


@pytest.fixture(scope="module")
def daily(inputs):
    return build_mart(inputs).cache()


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_traffic_reports(inputs):
    sessions = inputs.sessions
    assert bag(traffic.visits_per_source(sessions)) == Counter([("vk", 5), ("yandex", 3), ("google", 2), ("other sources", 1)])
    assert bag(traffic.paid_visits_by_period(sessions, "week")) == Counter(
        [("2023-22", 3, "vk"), ("2023-22", 3, "yandex"), ("2023-23", 1, "vk"), ("2023-23", 1, "other_adv_campaign")]
    )
    assert bag(traffic.paid_visits_by_period(sessions, "day")) == Counter(
        [
            (june(1), 2, "vk"), (june(2), 2, "yandex"), (june(4), 1, "vk"), (june(4), 1, "yandex"),
            (june(5), 1, "vk"), (june(7), 1, "other_adv_campaign"),
        ]
    )
    wide = traffic.daily_visits_wide(sessions)
    assert bag(wide) == Counter(
        [
            (june(1), 2, 0, 0, 0, 0), (june(2), 0, 2, 0, 0, 0), (june(3), 0, 0, 1, 0, 1), (june(4), 1, 1, 1, 0, 1),
            (june(5), 1, 0, 0, 0, 0), (june(6), 1, 0, 0, 0, 0), (june(7), 0, 0, 0, 0, 0),
        ]
    )
    assert bag(traffic.cumulative_visits(wide)) == Counter(
        [
            (june(1), 2, 0, 0, 0, 0), (june(2), 2, 2, 0, 0, 0), (june(3), 2, 2, 1, 0, 1), (june(4), 3, 3, 2, 0, 2),
            (june(5), 4, 3, 2, 0, 2), (june(6), 5, 3, 2, 0, 2), (june(7), 5, 3, 2, 0, 2),
        ]
    )


def test_mart_reports(daily):
    other = "other_adv_campaign"
    assert bag(reports.funnel_by_channel(daily)) == Counter([("yandex", 3, 2, 1), ("vk", 2, 1, 1), (other, 1, 0, 0)])
    assert bag(reports.leads_by_channel(daily)) == Counter([("yandex", 2), ("vk", 1), (other, 0)])
    assert bag(reports.purchases_by_channel(daily)) == Counter([("yandex", 1), ("vk", 1), (other, 0)])
    assert bag(reports.revenue_by_channel(daily)) == Counter([("yandex", 1200), ("vk", 300), (other, None)])
    assert bag(reports.cumulative_spend(daily)) == Counter(
        [(june(2), 0, 160, 0, 160), (june(4), 0, 0, 0, 160), (june(5), 50, 0, 50, 160), (june(7), 0, 0, 50, 160)]
    )
    assert bag(reports.campaign_spend_vk(daily)) == Counter([("cpc", "x", 50)])
    assert bag(reports.campaign_spend_yandex(daily)) == Counter([("cpc", "x", 160)])
    assert bag(reports.spend_by_source(daily)) == Counter([("vk", 50), ("yandex", 160)])


def expected_mart(inputs) -> Counter:
    """The campaign mart worked out row by row in plain Python."""
    late, text_last = dt.datetime.max, lambda value: (value is None, value or "")
    touch = {}
    for r in inputs.sessions.collect():
        if r.medium is not None and r.medium != "organic":
            tags = tuple(map(text_last, (r.source, r.medium, r.campaign)))
            key = (-((r.visit_date or late) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1), tags)
            if r.visitor_id not in touch or key < touch[r.visitor_id][0]:
                touch[r.visitor_id] = (key, r)
    credited = defaultdict(list)
    for r in inputs.leads.collect():
        own = touch.get(r.visitor_id) if r.visitor_id is not None else None
        if own and own[1].visit_date and r.created_at and r.created_at >= own[1].visit_date:
            credited[r.visitor_id].append(r)
    cost = []
    for feed in (inputs.vk_ads, inputs.ya_ads):
        spent: dict = {}
        for r in feed.collect():
            key = (r.utm_source, r.utm_medium, r.utm_campaign, r.campaign_date and r.campaign_date.date())
            if None not in key:
                amounts = spent.setdefault(key, [])
                amounts += [r.daily_spent] if r.daily_spent is not None else []
        cost.append({k: sum(v) for k, v in spent.items() if v})
    rows: dict = {}
    for visitor, (_, r) in touch.items():
        key = (r.source, r.medium, r.campaign, r.visit_date and r.visit_date.date())
        leads = credited[visitor]
        row = rows.setdefault(key, [0, 0, 0, []])
        row[0] += max(1, len(leads)) if visitor is not None else 0
        row[1] += sum(x.lead_id is not None for x in leads)
        row[2] += sum(x.lead_id is not None and x.status_id == 142 for x in leads)
        row[3] += [x.amount for x in leads if x.amount is not None]
    found = Counter()
    for key, (visitors, leads, purchases, amounts) in rows.items():
        one = [feed[key] for feed in cost if key in feed]
        found[(*key, visitors, one[0] if len(one) == 1 else None, leads, purchases, sum(amounts) if amounts else None)] += 1
    return found


def test_mart_on_odd_rows(spark, odd_dir):
    inputs = read_inputs(spark, odd_dir)
    assert bag(build_mart(inputs)) == expected_mart(inputs)


def test_correlation_is_null_without_variance(spark):
    rows = [(f"v{d}{i}", f"2023-06-0{d} 10:00:00", "vk", "cpc", "x") for d in (1, 2, 3) for i in range(d)]
    flat = rows + [(f"o{d}", f"2023-06-0{d} 11:00:00", "google", "organic", None) for d in (1, 2, 3)]
    assert tuple(traffic.paid_organic_correlation(sessions_df(spark, flat)).first()) == (3, None)
    rising = flat + [("p", "2023-06-03 12:00:00", "google", "organic", None)]
    assert traffic.paid_organic_correlation(sessions_df(spark, rising)).first().correlation == pytest.approx(0.8660254)


def test_slow_markov_chain_is_solved_exactly():
    table = pd.DataFrame(
        [("start", "a", 1), ("a", "a", 10**9), ("a", "conversion", 1), ("a", "null", 3)], columns=["from_state", "to_state", "transitions"]
    )
    assert markov.conversion_probability(table, None) == pytest.approx(0.25, abs=1e-6)
    assert markov.conversion_probability(table, "a") == 0.0


def test_exported_text_survives_a_csv_reader(spark, tmp_path):
    rows = [('say "hi"', "a,b"), ("two\nlines", 'back\\slash "x"'), (" kept ", "plain")]
    path = write_csv(spark.createDataFrame(rows, "one string, two string"), str(tmp_path / "out.csv"))
    with open(path, newline="", encoding="utf-8") as lines:
        assert list(csv.reader(lines))[1:] == [list(r) for r in rows]


def test_refreshed_views_see_added_files(spark, tmp_path):
    folder = str(tmp_path / "rows")
    spark.range(3).write.parquet(folder)
    publish_view(spark.read.parquet(folder).where("id >= 0"), "added_files")
    spark.range(4).write.mode("append").parquet(folder)
    refresh_views(spark, "added_files")
    assert spark.sql("SELECT count(*) FROM added_files").first()[0] == 7


def test_hot_visitors_are_split_when_leads_are_credited(spark):
    """One made-up visitor has half of all leads; adaptive execution must split that side."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    visitor = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.sha2(F.col("id").cast("string"), 256))
    leads = spark.range(0, 40_000, 1, 8).select(
        visitor.alias("visitor_id"), F.sha2(F.col("id").cast("string"), 256).alias("lead_id"),
        F.to_timestamp_ntz(F.lit("2023-07-01 00:00:00")).alias("created_at"), F.col("id").alias("amount"),
        F.lit(None).cast("string").alias("closing_reason"), F.lit(142).alias("status_id"),
    )
    sessions = leads.select(
        "visitor_id", F.to_timestamp_ntz(F.lit("2023-06-01 00:00:00")).alias("visit_date"),
        F.lit("vk").alias("source"), F.lit("cpc").alias("medium"), F.lit("x").alias("campaign"),
    )
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        touch = touches.last_paid_touch(sessions)
        for result in (attribution.attributed_leads(touch, leads), attribution.lead_attribution_status(leads, touch)):
            assert len(result.collect()) == 40_000
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_linear_credit_over_chunks_equals_listing_pairs(spark):
    days = [f"2023-06-{d:02d} 10:00:00" for d in range(1, 25)]
    sessions = sessions_df(spark, [("a", t, "vk" if i % 3 else "yandex", "cpc", None) for i, t in enumerate(days)])
    leads = leads_df(spark, [("a", str(i), t, 100, None, 142) for i, t in enumerate(days[4::5])])
    expected = defaultdict(float)
    for lead in days[4::5]:
        earlier = [i for i, t in enumerate(days) if t <= lead]
        for i in earlier:
            expected["vk" if i % 3 else "yandex"] += 1 / len(earlier)
    for chunks in (1, 5):
        found = attribution.linear_attribution_by_campaign(sessions, leads, chunks=chunks).collect()
        assert {r.source: r.credited_purchases for r in found} == pytest.approx(dict(expected))


def test_time_decay_credit_equals_listing_pairs(spark):
    # Made-up history: visits decades apart, at the instant of a purchase and repeated, with NULL tags and amounts.
    visits = [("a", f"2023-06-{1 + i:02d} {i % 24:02d}:30:15", "vk" if i % 3 else "yandex", "cpc", None) for i in range(24)]
    visits += [("a", "1931-01-05 00:00:00", "old", "cpc", "x"), ("b", "1970-01-01 00:00:00", "only", "cpc", "x")]
    visits += [("a", "2023-06-05 04:30:15", "vk", "cpc", None), ("a", "2023-07-20 00:00:00", "late", "cpc", "x")]
    visits += [("c", f"{year}-03-01 12:00:00", f"y{year}", "cpc", None) for year in range(1950, 2020, 3)]
    buys = [("a", "2023-06-05 04:30:15", 100), ("a", "2023-06-17 00:00:00", None), ("a", "2023-07-01 00:00:00", 70)]
    buys += [("b", "2023-01-01 00:00:00", 10), ("a", "1931-01-04 00:00:00", 9), ("c", "1980-01-01 00:00:00", 5), ("c", "2024-01-01 00:00:00", 7)]
    buys.append(buys[0])
    expected = defaultdict(lambda: [0.0, 0.0])
    at = dt.datetime.fromisoformat
    for visitor, bought, amount in buys:
        ages = [(v[2], (at(bought) - at(v[1])) / dt.timedelta(days=7)) for v in visits if v[0] == visitor and at(v[1]) <= at(bought)]
        newest = min((age for _, age in ages), default=0)
        total = sum(2 ** (newest - age) for _, age in ages)
        for source, age in ages:
            expected[source][0] += 2 ** (newest - age) / total
            expected[source][1] += 2 ** (newest - age) / total * (amount or 0)
    leads = leads_df(spark, [(v, str(i), t, amount, None, 142) for i, (v, t, amount) in enumerate(buys)])
    for chunks in (1, 6):
        found = attribution.time_decay_attribution_by_campaign(sessions_df(spark, visits), leads, chunks=chunks).collect()
        assert {r.source: r.credited_purchases for r in found} == pytest.approx({s: c[0] for s, c in expected.items()}, abs=1e-12)
        assert {r.source: r.credited_revenue for r in found} == pytest.approx({s: c[1] for s, c in expected.items()}, abs=1e-10)


def test_refreshed_reports_equal_their_queries(spark, odd_dir, tmp_path):
    stored = dashboard.refresh_dashboard(spark, odd_dir, str(tmp_path))
    for name in dashboard.CHART_REPORTS:
        own = next(getattr(jobs, name) for jobs in (dashboard, attribution_jobs, traffic_jobs) if hasattr(jobs, name))
        assert bag(stored[name]) == bag(own(spark, odd_dir)), name
