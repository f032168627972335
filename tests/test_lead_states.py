"""Lead histories, the restated mart, acquisition costs and tag repair on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickmart.operators import crm, mart, quality, spend, touches
from clickmart.plans import dashboard, maintenance
from clickmart.sources.schemas import LEAD_CHANGES, SESSIONS
from tests.fixtures import hand_inputs, leads_df, ts
from tests.helpers import rows_of


def _changes(spark, rows):
    return spark.createDataFrame([(i, lead, ts(at), op, st, a, r) for i, lead, at, op, st, a, r in rows], LEAD_CHANGES)


def test_lead_history_runs_on_across_deletes(spark):
    leads = leads_df(spark, [("a", "1", "2023-06-01 00:00:00", 100, None, 10), ("b", "2", None, None, "lost", 143)])
    changes = _changes(spark, [
        (4, "1", "2023-06-05 00:00:00", "upsert", 30, None, None),
        (1, "1", "2023-06-02 00:00:00", "upsert", 20, None, "x"),
        (3, "1", "2023-06-04 00:00:00", "delete", None, 999, None),
        (2, "1", "2023-06-03 00:00:00", "upsert", 142, 70, None),
        (2, "1", "2023-06-03 00:00:00", "upsert", 142, 70, None),
        (5, "3", "2023-06-05 00:00:00", "upsert", 10, 5, None),
    ])
    valid, _ = crm.split_changes(changes)
    got = sorted(rows_of(crm.lead_history(leads, valid)), key=lambda r: r[:2])
    d = [ts(f"2023-06-0{n} 00:00:00") for n in range(1, 6)]
    assert got == [
        ("1", 1, d[0], d[1], 10, 100, None),
        ("1", 2, d[1], d[2], 20, 100, "x"),
        ("1", 3, d[2], d[3], 142, 70, None),
        ("1", 4, d[4], None, 30, None, None),
        ("2", 1, None, None, 143, None, "lost"),
        ("3", 1, d[4], None, 10, 5, None),
    ]


def test_current_states_are_the_merged_leads(spark, odd_dir):
    columns = ["lead_id", "status_id", "amount", "closing_reason"]
    current = maintenance.lead_history(spark, odd_dir).filter(F.col("valid_to").isNull()).select(columns)
    merged = maintenance.lead_upsert(spark, odd_dir).select(columns)
    assert sorted(rows_of(current), key=repr) == sorted(rows_of(merged), key=repr)


def test_restated_days_list_only_changes(spark):
    inputs = hand_inputs(spark)
    # Lead 3 predates the touch it would count for; lead 4 shrinks and lead 1 goes.
    changes = _changes(spark, [
        (1, "4", "2023-06-09 00:00:00", "upsert", 143, 250, None),
        (2, "1", "2023-06-09 00:00:00", "delete", None, None, None),
        (3, "3", "2023-06-09 00:00:00", "upsert", 143, 1, None),
    ])
    touch = touches.last_paid_touch(inputs.sessions)
    vk, ya = spend.daily_spend_vk(inputs.vk_ads), spend.daily_spend_yandex(inputs.ya_ads)
    before, after = (
        mart.campaign_daily(touch, rows, vk, ya) for rows in (inputs.leads, crm.merge_changes(inputs.leads, changes))
    )
    got = sorted(rows_of(mart.restated_days(before, after)))
    june = [ts(f"2023-06-0{n} 00:00:00").date() for n in range(1, 5)]
    assert got == [
        ("vk", "cpc", "y", june[3], 1, 1, 1, 0, 300, 250),
        ("yandex", "cpc", "x", june[1], 2, 1, 1, 0, 1200, 200),
    ]


def test_acquisition_cost_splits_each_day_over_its_visits(spark):
    inputs = hand_inputs(spark)
    got = {r[0]: r[1:] for r in rows_of(mart.visitor_acquisition_cost(
        inputs.sessions, touches.first_paid_touch(inputs.sessions), inputs.leads,
        spend.daily_spend_vk(inputs.vk_ads), spend.daily_spend_yandex(inputs.ya_ads),
    ))}
    # 1 June: 90 over a and c; 2 June: 160 over a and b; 5 June: 50 for c; d's day has spend in both feeds.
    assert got == {
        "a": (2, 125.0, 2, 1, 1200),
        "b": (1, 80.0, 0, 0, None),
        "c": (2, 95.0, 1, 1, 500),
        "d": (2, None, 1, 1, 300),
        "f": (1, None, 0, 0, None),
    }


def test_acquisition_cost_keeps_every_visit_and_lead(spark, odd_dir):
    rows = dashboard.visitor_acquisition_cost(spark, odd_dir)
    total = rows.agg(F.sum("paid_visits"), F.count(F.lit(1)), F.countDistinct("visitor_id")).first()
    paid = spark.read.parquet(f"{odd_dir}/sessions.parquet").filter("medium <> 'organic'")
    assert total[0] == paid.count()
    assert total[1] == paid.select("visitor_id").distinct().count()


@pytest.mark.parametrize(
    "page, expected",
    [
        ("https://shop.test/?utm_source=vk&utm_medium=cpc", "vk"),
        ("https://shop.test/?utm_source=&utm_source=a=b&utm_source=c", "a=b"),
        ("https://shop.test/?x=1&utm_source=%D0%B2%D0%BA+ads", "вк ads"),
        ("https://shop.test/?q=a?b&utm_source=+VK+", " VK "),
        ("https://shop.test/?utm_source=100%+sure", "100%+sure"),
        ("https://shop.test/?utm_source=%FF+x", "%FF+x"),
        ("https://shop.test/?utm_source=%EF%BF%BD+x", "\ufffd x"),
        ("https://shop.test/?utm_source=%+1", "%+1"),
        ("https://shop.test/#?utm_source=vk", None),
        ("https://shop.test/?UTM_SOURCE=vk&xutm_source=b&utm_source", None),
        ("utm_source=vk", None),
        ("", None),
        (None, None),
    ],
)
def test_lost_source_comes_from_the_landing_page(spark, page, expected):
    row = spark.createDataFrame([("v", None, page, None, "", None, None)], SESSIONS)
    restored = quality.restore_session_tags(row)
    got = restored.first()
    assert (got.source, got.medium, got.campaign) == (expected, "", None)
    assert got.tags_restored == (expected is not None)
    again = quality.restore_session_tags(restored.drop("tags_restored"))
    assert again.first().tags_restored == 0


def test_restored_log_keeps_every_row(spark, odd_dir):
    before = spark.read.parquet(f"{odd_dir}/sessions.parquet")
    after = maintenance.restore_session_tags(spark, odd_dir)
    assert after.columns == [*SESSIONS.fieldNames(), "tags_restored"]
    same = ["visitor_id", "visit_date", "landing_page", "content"]
    assert sorted(rows_of(after.select(same)), key=repr) == sorted(rows_of(before.select(same)), key=repr)
