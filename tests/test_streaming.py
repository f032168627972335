"""Streaming jobs on hand-built arrivals: late rows, moved touches and restarts."""

from __future__ import annotations

import datetime as dt
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.operators import kpis, touches
from clickmart.operators.attribution import attributed_leads
from clickmart.plans.dashboard import build_mart
from clickmart.sources import MarketingInputs, read_inputs
from clickmart.streaming import changelog, jobs, visitor_totals
from clickmart.streaming.jobs import StreamFolders
from tests.fixtures import LEAD_ROWS, SESSION_ROWS, VK_ROWS, YA_ROWS, ads_df, hand_inputs, leads_df, sessions_df
from tests.helpers import rows_of

# Made-up arrivals: in the first landing visitor 'a' is only known from its 1 June
# VK visit; its 2 June Yandex visit and a later 9 June paid visit of 'c'
# arrive late in the second landing and move both touches to other days.
FIRST_LANDING_SESSIONS = [r for r in SESSION_ROWS if not (r[0] == "a" and r[1].startswith("2023-06-02"))]
SECOND_LANDING_SESSIONS = [
    ("a", "2023-06-02 10:00:00", "yandex", "cpc", "x"),
    ("c", "2023-06-09 09:00:00", "vk", "cpm", "z"),
    (None, "2023-06-09 10:00:00", "vk", "cpc", "x"),
    ("g", None, "vk", "cpc", "x"),
]
SECOND_LANDING_LEADS = [("c", "6", "2023-06-10 09:00:00", 900, "won", 142), ("g", "7", "2023-06-10 09:00:00", 50, None, 143)]


def _key(row):
    return repr(row)


@pytest.fixture(params=[changelog.DEFAULT_COMPACT_EVERY, 1], ids=["rare-snapshots", "snapshot-every-batch"])
def folders(tmp_path, request):
    return StreamFolders(
        landing=str(tmp_path / "landing"),
        results=str(tmp_path / "results"),
        checkpoints=str(tmp_path / "ck"),
        compact_every=request.param,
    )


def _land(df, folders, table):
    df.coalesce(1).write.mode("append").parquet(folders.table(table))


def test_campaign_mart_follows_late_sessions(spark, folders):
    s1, l1 = sessions_df(spark, FIRST_LANDING_SESSIONS), leads_df(spark, LEAD_ROWS)
    vk, ya = ads_df(spark, VK_ROWS), ads_df(spark, YA_ROWS)
    for df, table in ((s1, "sessions"), (l1, "leads"), (vk, "vk_ads"), (ya, "ya_ads")):
        _land(df, folders, table)
    jobs.await_all(jobs.start_kpi_summary(spark, folders))
    expected = build_mart(MarketingInputs(s1, l1, vk, ya))
    assert sorted(rows_of(jobs.campaign_daily(spark, folders)), key=_key) == sorted(rows_of(expected), key=_key)

    s2, l2 = sessions_df(spark, SECOND_LANDING_SESSIONS), leads_df(spark, SECOND_LANDING_LEADS)
    _land(s2, folders, "sessions")
    _land(l2, folders, "leads")
    # A restart from the checkpoints reads only the new files.
    jobs.await_all(jobs.start_kpi_summary(spark, folders))
    all_sessions, all_leads = s1.unionByName(s2), l1.unionByName(l2)
    expected = build_mart(MarketingInputs(all_sessions, all_leads, vk, ya))
    got = sorted(rows_of(jobs.campaign_daily(spark, folders)), key=_key)
    assert got == sorted(rows_of(expected), key=_key)
    assert rows_of(jobs.kpi_summary(spark, folders)) == rows_of(kpis.kpi_summary(expected, all_sessions))
    # Running again with no new files changes nothing.
    jobs.await_all(jobs.start_kpi_summary(spark, folders))
    assert sorted(rows_of(jobs.campaign_daily(spark, folders)), key=_key) == got


def test_live_touch_and_traffic(spark, folders):
    _land(sessions_df(spark, FIRST_LANDING_SESSIONS), folders, "sessions")
    jobs.await_all(jobs.start_last_paid_touch(spark, folders) + jobs.start_daily_paid_visits(spark, folders))
    _land(sessions_df(spark, SECOND_LANDING_SESSIONS), folders, "sessions")
    jobs.await_all(jobs.start_last_paid_touch(spark, folders) + jobs.start_daily_paid_visits(spark, folders))
    everything = sessions_df(spark, FIRST_LANDING_SESSIONS + SECOND_LANDING_SESSIONS)
    assert sorted(rows_of(jobs.last_paid_touch_current(spark, folders)), key=_key) == sorted(
        rows_of(touches.last_paid_touch(everything)), key=_key
    )
    days = {(r.visit_date, r.smc): r.visitors_count for r in jobs.daily_paid_visits(spark, folders).collect()}
    assert days[(dt.date(2023, 6, 2), "yandex")] == 2


def test_changelog_replayed_batch_applies_once(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = str(tmp_path / "t")
    changelog.write_changes(spark.createDataFrame([("a", 1), (None, 2)], schema), table, 0)
    batch1 = spark.createDataFrame([("a", 5), ("b", 0)], schema)
    changelog.write_changes(batch1, table, 1, deleted=F.col("v") == 0)
    changelog.write_changes(batch1, table, 1, deleted=F.col("v") == 0)
    current = sorted(rows_of(changelog.read_current(spark, table, schema, ["k"])), key=_key)
    assert current == sorted([("a", 5), (None, 2)], key=_key)
    before = rows_of(changelog.read_current(spark, table, schema, ["k"], upto_batch=0))
    assert sorted(before, key=_key) == sorted([("a", 1), (None, 2)], key=_key)


def test_snapshots_give_the_same_rows_as_the_whole_log(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = str(tmp_path / "t")
    batches = [
        [("a", 1), (None, 2), ("b", 3)],
        [("a", 5), ("b", 0)],
        [("c", 7)],
        [("b", 4), (None, 0)],
        [("a", 6)],
    ]
    expected_after = []
    live: dict = {}
    for n, rows in enumerate(batches):
        changelog.write_changes(spark.createDataFrame(rows, schema), table, n, deleted=F.col("v") == 0)
        changelog.compact(spark, table, schema, ["k"], n, every=2)
        for k, v in rows:
            if v == 0:
                live.pop(k, None)
            else:
                live[k] = v
        expected_after.append(sorted(live.items(), key=_key))
    assert changelog.path_exists(spark, f"{table}/{changelog.SNAPSHOTS}/upto=2/_SUCCESS")
    assert changelog.path_exists(spark, f"{table}/{changelog.SNAPSHOTS}/upto=4/_SUCCESS")
    assert sorted(rows_of(changelog.read_current(spark, table, schema, ["k"])), key=_key) == expected_after[-1]
    for n, expected in enumerate(expected_after):
        got = rows_of(changelog.read_current(spark, table, schema, ["k"], upto_batch=n))
        assert sorted(got, key=_key) == expected
    # A replayed batch rebuilds its snapshot from the batches before it.
    changelog.write_changes(spark.createDataFrame(batches[4], schema), table, 4, deleted=F.col("v") == 0)
    changelog.compact(spark, table, schema, ["k"], 4, every=2)
    assert sorted(rows_of(changelog.read_current(spark, table, schema, ["k"])), key=_key) == expected_after[-1]


def test_live_mart_on_odd_rows_matches_the_batch_mart(spark, odd_dir, tmp_path):
    inputs = read_inputs(spark, odd_dir)
    folders = StreamFolders(
        landing=str(tmp_path / "landing"),
        results=str(tmp_path / "results"),
        checkpoints=str(tmp_path / "ck"),
        compact_every=2,
    )
    tables = {"sessions": inputs.sessions, "leads": inputs.leads, "vk_ads": inputs.vk_ads, "ya_ads": inputs.ya_ads}
    # Each table arrives in three parts cut by a hash of the whole row, so
    # repeated rows and keys land together or apart in no fixed order.
    for part in range(3):
        for name, df in tables.items():
            piece = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == part)
            _land(piece, folders, name)
        jobs.await_all(jobs.start_campaign_daily(spark, folders))
    expected = build_mart(inputs)
    got = sorted(rows_of(jobs.campaign_daily(spark, folders)), key=_key)
    assert got == sorted(rows_of(expected), key=_key)


def test_always_on_mart_starts_before_any_touch_exists(spark, tmp_path):
    always_on = StreamFolders(
        landing=str(tmp_path / "landing"),
        results=str(tmp_path / "results"),
        checkpoints=str(tmp_path / "ck"),
        trigger={"processingTime": "1 second"},
    )
    inputs = hand_inputs(spark)
    for table in ("sessions", "leads", "vk_ads", "ya_ads"):
        _land(getattr(inputs, table), always_on, table)
    expected = sorted(rows_of(build_mart(inputs)), key=_key)
    queries = jobs.start_campaign_daily(spark, always_on)
    try:
        deadline = time.monotonic() + 120
        got = None
        while got != expected and time.monotonic() < deadline:
            time.sleep(1)
            assert all(q.exception() is None for q in queries)
            got = sorted(rows_of(jobs.campaign_daily(spark, always_on)), key=_key)
    finally:
        for q in queries:
            q.stop()
    assert got == expected


def test_appended_rows_are_read_once_across_snapshots(spark, tmp_path):
    schema = T.StructType([T.StructField("v", T.LongType())])
    table = str(tmp_path / "t")
    for n in range(5):
        for _ in range(2):  # every batch is replayed once
            changelog.append_rows(spark.createDataFrame([(n,), (n,)], schema), table, n)
            changelog.compact_appended(spark, table, schema, n, every=2)
        got = sorted(r.v for r in changelog.read_appended(spark, table, schema, n).collect())
        assert got == sorted(2 * list(range(n + 1)))
    assert changelog.path_exists(spark, f"{table}/{changelog.SNAPSHOTS}/upto=4/_SUCCESS")


def test_streamed_leads_equal_the_batch_credit(spark, folders):
    sessions = sessions_df(spark)
    for part in (LEAD_ROWS[:2], LEAD_ROWS[2:]):
        _land(leads_df(spark, part), folders, "leads")
        jobs.await_all(jobs.start_attributed_leads(spark, folders, sessions))
    expected = attributed_leads(touches.last_paid_touch(sessions), leads_df(spark))
    assert sorted(rows_of(jobs.attributed_leads(spark, folders)), key=_key) == sorted(rows_of(expected), key=_key)


def test_leads_follow_sessions_that_arrive_between_restarts(spark, folders):
    """Made-up late visits move touches of leads that were credited before the restart."""
    leads = leads_df(spark, LEAD_ROWS[:3] + LEAD_ROWS[:1])
    _land(leads, folders, "leads")
    jobs.await_all(jobs.start_attributed_leads(spark, folders, sessions_df(spark, FIRST_LANDING_SESSIONS)))
    sessions = sessions_df(spark, FIRST_LANDING_SESSIONS + SECOND_LANDING_SESSIONS)
    for more in (None, leads_df(spark, SECOND_LANDING_LEADS)):
        if more is not None:
            _land(more, folders, "leads")
            leads = leads.unionByName(more)
        jobs.await_all(jobs.start_attributed_leads(spark, folders, sessions))
        expected = attributed_leads(touches.last_paid_touch(sessions), leads)
        assert sorted(rows_of(jobs.attributed_leads(spark, folders)), key=_key) == sorted(rows_of(expected), key=_key)


def test_live_touches_hold_no_state(spark, folders):
    """What a batch costs must not grow with the visitors seen before."""
    for rows in (FIRST_LANDING_SESSIONS, SECOND_LANDING_SESSIONS):
        _land(sessions_df(spark, rows), folders, "sessions")
        queries = jobs.start_last_paid_touch(spark, folders)
        jobs.await_all(queries)
        assert [p.stateOperators for q in queries for p in q.recentProgress if p.numInputRows] == [[]]


def test_a_batch_revises_only_visitors_whose_touch_or_leads_change(spark):
    """Made-up visits: 'a' comes again later, 'b' gets an earlier visit, 'c' a lead, 'd' is new."""
    stored = sessions_df(spark, [(v, "2023-06-02 10:00:00", "vk", "cpc", "x") for v in "abc"])
    late = [("a", "2023-06-03 10:00:00", "vk", "cpc", "y"), ("b", "2023-06-01 10:00:00", "vk", "cpc", "y"), ("d", "2023-06-01 10:00:00", "vk", "cpc", "y")]
    leads = spark.createDataFrame([("a", False), ("b", False), ("c", True), ("e", True)], "visitor_id string, is_new boolean")
    revised = visitor_totals.revised_touches(sessions_df(spark, late), stored, leads)
    found = {(r.visitor_id, r.campaign, r.old_campaign, r.has_leads) for r in revised.collect()}
    assert found == {("a", "y", "x", True), ("c", "x", "x", True), ("d", "y", None, False)}


def test_touches_for_streamed_leads_are_stored_compactly(spark, folders):
    _land(leads_df(spark, LEAD_ROWS), folders, "leads")
    jobs.await_all(jobs.start_attributed_leads(spark, folders, sessions_df(spark)))
    files = list(Path(folders.result("_touches_snapshot")).glob("*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)
