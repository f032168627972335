"""The mart over cleaned inputs, and acquisition costs by week, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickmart.operators import spend, touches
from clickmart.plans import dashboard
from clickmart.sources import read_table
from clickmart.sources.schemas import LEAD_CHANGES, SESSIONS
from tests.fixtures import SESSION_ROWS, hand_inputs, ts
from tests.helpers import rows_of


def _store(folder, tables) -> str:
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def clean_tables(spark):
    inputs = hand_inputs(spark)
    return {name: getattr(inputs, name) for name in ("sessions", "leads", "vk_ads", "ya_ads")} | {
        "lead_changes": spark.createDataFrame([], LEAD_CHANGES)
    }


def test_clean_inputs_stay_as_they_are(spark, clean_tables, tmp_path):
    # Only the repeated export line of the hand-made rows differs: both have other amounts, so both stay.
    data_dir = _store(tmp_path / "in", clean_tables)
    assert sorted(rows_of(dashboard.clean_campaign_daily(spark, data_dir)), key=repr) == sorted(
        rows_of(dashboard.campaign_daily(spark, data_dir)), key=repr
    )


def test_spelling_repeats_lost_tags_and_deliveries_make_no_difference(spark, clean_tables, tmp_path):
    rows = []
    for i, (visitor, at, source, medium, campaign) in enumerate(SESSION_ROWS):
        page = f"https://school.example/?utm_campaign={campaign}&utm_source={source}"
        lost = i % 3 == 0 and source is not None and campaign is not None
        shown = (None, medium, None) if lost else (source and f" {source.upper()}", medium and f"{medium.title()} ", campaign)
        rows.append((visitor, ts(at), page if lost else None, *shown, None))
    changes = [
        (1, "1", "2023-06-09 00:00:00", "upsert", 142, 1500), (2, "2", "2023-06-09 00:00:00", "delete", None, None),
        (3, "", "2023-06-09 00:00:00", "upsert", 142, 1), (4, "3", "2023-06-09 00:00:00", "noop", 142, 1),
    ]
    feed = spark.createDataFrame([(i, lead, ts(at), op, status, amount, None) for i, lead, at, op, status, amount in changes], LEAD_CHANGES)
    dirty = clean_tables | {
        "sessions": spark.createDataFrame(rows + rows[::2], SESSIONS),
        "vk_ads": clean_tables["vk_ads"].withColumn("utm_medium", F.upper("utm_medium")).unionByName(clean_tables["vk_ads"]),
        "lead_changes": feed.unionByName(feed),
    }
    leads = clean_tables["leads"].filter("lead_id != '2'").withColumn("amount", F.when(F.col("lead_id") == "1", 1500).otherwise(F.col("amount")))
    expected = dashboard.campaign_daily(spark, _store(tmp_path / "clean", clean_tables | {"leads": leads}))
    found = dashboard.clean_campaign_daily(spark, _store(tmp_path / "dirty", dirty), str(tmp_path / "out"))
    assert sorted(rows_of(found), key=repr) == sorted(rows_of(expected), key=repr)
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()} == {"empty_lead_id", "invalid_op"}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_weekly_acquisition_cost_sums_the_visitors(spark, data_root, name):
    folder = f"{data_root}/{name}"
    costs = {r.visitor_id: r for r in dashboard.visitor_acquisition_cost(spark, folder).collect()}
    expected: dict[tuple, list] = {}
    for r in touches.first_paid_touch(read_table(spark, folder, "sessions")).collect():
        week = "{0:04d}-{1:02d}".format(*r.visit_date.isocalendar())
        expected.setdefault((week, r.source if r.source in ("vk", "yandex") else "other_adv_campaign"), []).append(costs[r.visitor_id])
    found = {(r.week_no, r.channel): r for r in dashboard.visitor_acquisition_cost_by_week(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, own in expected.items():
        spent, earned = ([r[c] for r in own if r[c] is not None] for c in ("ad_cost", "revenue"))
        assert found[key].new_visitors == len(own) and found[key].revenue == (sum(earned) if earned else None)
        assert found[key].ad_cost == (pytest.approx(sum(spent)) if spent else None)
        assert found[key].cost_per_visitor == (pytest.approx(sum(spent) / len(own)) if spent else None)


def test_spend_spelled_two_ways_is_one_campaign(spark, clean_tables, tmp_path):
    feed = clean_tables["ya_ads"].unionByName(clean_tables["ya_ads"].withColumn("utm_source", F.upper("utm_source")))
    inputs = dashboard.clean_marketing_inputs(spark, _store(tmp_path / "in", clean_tables | {"ya_ads": feed}), str(tmp_path / "out"))
    assert sorted(rows_of(spend.daily_spend_yandex(inputs.ya_ads)), key=repr) == sorted(rows_of(spend.daily_spend_yandex(clean_tables["ya_ads"])), key=repr)
