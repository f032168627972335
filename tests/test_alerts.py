"""Visit bursts, quick leads and stalled leads: streams in several landings against plain Python over all rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmart.operators import crm
from clickmart.sources import read_table
from clickmart.streaming import alerts, changelog, jobs
from clickmart.streaming.jobs import StreamFolders
from tests.fixtures import leads_df, sessions_df, ts

HALF_HOUR, HOUR, WEEK = dt.timedelta(minutes=30), dt.timedelta(hours=1), dt.timedelta(days=7)


@pytest.fixture
def folders(tmp_path):
    """Every second batch makes a snapshot, so results come from snapshots and later batches."""
    return StreamFolders(str(tmp_path / "landing"), str(tmp_path / "results"), str(tmp_path / "checkpoints"), compact_every=2)


def run_in_landings(spark, folders, tables, start, landings=4):
    """Land a scattered quarter of each table at a time, so that many rows come late, and restart the job each time."""
    for i in range(landings):
        for name, rows in tables.items():
            rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(landings)) == i).write.mode("append").parquet(folders.table(name))
        jobs.await_all(start())
    jobs.await_all(start())  # nothing new, nothing changes


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def bursts(sessions) -> list[tuple]:
    visitors: dict[str, list] = {}
    for r in sessions.collect():
        if r.visitor_id is not None and r.visit_date is not None:
            visitors.setdefault(r.visitor_id, []).append((r.visit_date, r.medium not in (None, "organic")))
    found = []
    for visitor, visits in visitors.items():
        runs: list[list] = []
        for visit in sorted(visits):
            if runs and visit[0] - runs[-1][-1][0] <= HALF_HOUR:
                runs[-1].append(visit)
            else:
                runs.append([visit])
        found += [(visitor, run[0][0], run[-1][0], len(run), sum(paid for _, paid in run)) for run in runs if len(run) > 1]
    return sorted(found, key=repr)


def test_visit_bursts(spark, folders, odd_dir):
    edge = sessions_df(spark, [("x", f"2023-06-01 {t}", "vk", "cpc", "x") for t in ("10:00:00", "10:30:00", "11:00:01", "11:29:00", "11:59:00", "12:29:00")])
    sessions = read_table(spark, odd_dir, "sessions").unionByName(edge)
    run_in_landings(spark, folders, {"sessions": sessions}, lambda: alerts.start_visit_bursts(spark, folders))
    found = rows(alerts.visit_bursts(spark, folders))
    assert found == bursts(sessions)
    assert [r[1:] for r in found if r[0] == "x"] == [
        (ts("2023-06-01 10:00:00"), ts("2023-06-01 10:30:00"), 2, 2),
        (ts("2023-06-01 11:00:01"), ts("2023-06-01 12:29:00"), 4, 4),
    ]


def test_live_bursts_hold_no_state_and_shuffle_stored_visits_once(spark, folders):
    for day in ("2023-06-01", "2023-06-02"):
        sessions_df(spark, [("x", f"{day} 10:00:00", "vk", "cpc", "x")] * 2).write.mode("append").parquet(folders.table("sessions"))
        queries = alerts.start_visit_bursts(spark, folders)
        jobs.await_all(queries)
        assert [p.stateOperators for q in queries for p in q.recentProgress if p.numInputRows] == [[]]
    found = alerts.visit_bursts(spark, folders)
    assert [r.visits for r in found.collect()] == [2, 2]
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1


def quick_leads(sessions, leads) -> list[tuple]:
    visits: dict[str, list] = {}
    for r in sessions.collect():
        if None not in (r.visitor_id, r.visit_date, r.medium) and r.medium != "organic":
            visits.setdefault(r.visitor_id, []).append((r.visit_date, r.source, r.medium, r.campaign))
    found = []
    for r in leads.collect():
        near = [v for v in visits.get(r.visitor_id, []) if r.created_at and dt.timedelta(0) <= r.created_at - v[0] <= HOUR]
        if near:
            latest = max(v[0] for v in near)
            best = min((v for v in near if v[0] == latest), key=lambda v: [(tag is None, (tag or "").encode()) for tag in v[1:]])
            found.append((r.visitor_id, r.lead_id, r.created_at, *best))
    return sorted(found, key=repr)


def test_quick_leads(spark, folders, odd_dir):
    times = ["09:00:00", "09:59:59", "10:00:00", "10:00:01", "23:30:00"]
    sessions = sessions_df(spark, [("x", f"2023-06-01 {t}", "vk", "cpc", str(i)) for i, t in enumerate(times)] + [("x", "2023-06-01 23:30:00", None, "cpc", "0")])
    leads = leads_df(spark, [("x", str(i), at, 1, None, 1) for i, at in enumerate(["2023-06-01 10:00:00", "2023-06-01 11:00:01", "2023-06-01 11:00:02", "2023-06-02 00:30:00"])] * 2)
    sessions, leads = read_table(spark, odd_dir, "sessions").unionByName(sessions), read_table(spark, odd_dir, "leads").unionByName(leads)
    run_in_landings(spark, folders, {"sessions": sessions, "leads": leads}, lambda: alerts.start_quick_leads(spark, folders))
    found = rows(alerts.quick_leads(spark, folders))
    assert found == quick_leads(sessions, leads)
    assert [(r[1], r[6]) for r in found if r[0] == "x"] == [("0", "2"), ("0", "2"), ("1", "3"), ("1", "3"), ("3", "4"), ("3", "4")]


def stalled(leads, changes) -> list[tuple]:
    latest = max([r.created_at for r in leads.collect() if r.created_at] + [r.changed_at for r in changes.collect()])
    stages: dict[str, list] = {}
    for r in sorted(crm.lead_history(leads, crm.split_changes(changes)[0]).collect(), key=lambda r: (r.lead_id, r.version)):
        own = stages.setdefault(r.lead_id, [])
        if own and own[-1][0] == r.status_id and r.valid_from is not None and own[-1][2] == r.valid_from:
            own[-1][2] = r.valid_to
        else:
            own.append([r.status_id, r.valid_from, r.valid_to])
    return sorted(
        ((lead, status, since, since + WEEK) for lead, own in stages.items() for status, since, until in own
         if status not in (142, 143) and since is not None and (until or latest) - since >= WEEK),
        key=repr,
    )


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_stalled_leads(spark, folders, data_root, name):
    leads, changes = (read_table(spark, f"{data_root}/{name}", table) for table in ("leads", "lead_changes"))
    run_in_landings(spark, folders, {"lead_changes": changes}, lambda: alerts.start_stalled_leads(spark, folders, leads))
    found = rows(alerts.stalled_leads(spark, folders))
    assert found == stalled(leads, changes) and found


def test_a_batch_reads_only_the_parts_of_its_own_keys(spark, tmp_path):
    table = str(tmp_path / "table")
    rows_in = changelog.with_part(spark.range(1000).selectExpr("CAST(id AS string) AS visitor_id", "id AS n"), "visitor_id")
    changelog.write_changes(rows_in, table, 0)
    few = spark.createDataFrame([("7",), ("8",)], "visitor_id string")
    parts = changelog.parts_of(few, "visitor_id")
    read = changelog.read_current(spark, table, rows_in.schema, ["visitor_id"], where=F.col(changelog.PART).isin(parts))
    files = {r.file for r in read.select("part").distinct().withColumn("file", F.col("part")).collect()}
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert files == set(parts) and len(parts) <= 2
    assert "PartitionFilters: [" in plan and "part#" in plan.split("PartitionFilters: [")[1].split("]")[0]
