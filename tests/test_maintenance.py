"""Input checks, dedupe, day-partitioned ingest and the CRM change-feed merge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from clickmart.operators import crm
from clickmart.operators.crm_sql import LEAD_UPSERT_SQL
from clickmart.operators.quality_sql import DEDUPE_SESSIONS_SQL, SESSIONS_BY_DAY_SQL, VALIDATE_MARKETING_INPUTS_SQL
from clickmart.plans import maintenance
from clickmart.sources import SchemaMismatch
from tests.helpers import assert_same_rows, duckdb_over, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(data_dir):
    return duckdb_over(data_dir)


def test_dedupe_sessions(spark, data_dir, con):
    assert_same_rows(maintenance.dedupe_sessions(spark, data_dir), con, DEDUPE_SESSIONS_SQL)


def test_validate_counts_and_quarantine(spark, data_dir, con):
    quarantine = tempfile.mkdtemp(prefix="quarantine-")
    report, clean = maintenance.validate_inputs(spark, data_dir, quarantine)
    assert_same_rows(report, con, VALIDATE_MARKETING_INPUTS_SQL)
    assert report.count() == 23
    for table in maintenance.ATTRIBUTION_TABLES:
        bad = spark.read.parquet(f"{quarantine}/{table}/passed=false")
        total = con.sql(f"SELECT COUNT(*) FROM {table}").fetchall()[0][0]
        assert bad.count() + clean[table].count() == total
        assert bad.filter("size(broken_rules) = 0").count() == 0
        assert clean[table].schema == maintenance.read_table(spark, data_dir, table).schema


def test_passed_and_bad_rows_are_written_one_after_the_other(spark, data_dir, tmp_path):
    """A single write of both kinds would sort each input file's rows in memory."""
    maintenance.validate_inputs(spark, data_dir, str(tmp_path))
    for table in maintenance.ATTRIBUTION_TABLES:
        assert all((tmp_path / table / f"passed={passed}" / "_SUCCESS").exists() for passed in ("true", "false"))


def test_validate_rejects_a_changed_type(spark, tmp_path):
    path = tmp_path / "leads.parquet"
    spark.range(3).selectExpr("cast(id as string) as visitor_id", "id as lead_id").write.parquet(str(path))
    with pytest.raises(SchemaMismatch):
        maintenance.read_table(spark, str(tmp_path), "leads", verify=True)


def test_ingest_is_rerunnable(spark, data_dir, con, tmp_path):
    table = str(tmp_path / "sessions_by_day")
    maintenance.ingest_sessions_by_day(spark, data_dir, table)
    again = maintenance.ingest_sessions_by_day(spark, data_dir, table)
    assert_same_rows(again, con, SESSIONS_BY_DAY_SQL)


def _replay(leads_path: str, changes_path: str) -> dict[str, tuple]:
    """Brute-force merge: apply each valid change one by one in time order."""
    leads = pq.read_table(leads_path).to_pylist()
    changes = pq.read_table(changes_path).to_pylist()
    state: dict[str, dict] = {}

    def rank(row):
        return tuple((v is not None, v if v is not None else 0) for v in
                     (row["created_at"], row["status_id"], row["amount"], row["closing_reason"], row["visitor_id"]))

    for row in leads:
        if row["lead_id"] is None:
            continue
        cur = state.get(row["lead_id"])
        if cur is None or rank(row) > rank(cur):
            state[row["lead_id"]] = dict(row, updated_at=None)
    seen = set()
    valid = []
    for ch in changes:
        if ch["lead_id"] in (None, "") or ch["op"] not in ("upsert", "delete") or ch["change_id"] in seen:
            continue
        seen.add(ch["change_id"])
        valid.append(ch)
    for ch in sorted(valid, key=lambda c: (c["changed_at"], c["change_id"])):
        lid = ch["lead_id"]
        if ch["op"] == "delete":
            state.pop(lid, None)
            continue
        cur = state.get(lid)
        if cur is None:
            cur = {"lead_id": lid, "visitor_id": None, "created_at": ch["changed_at"], "amount": None}
            state[lid] = cur
        cur["status_id"] = ch["status_id"]
        cur["closing_reason"] = ch["closing_reason"]
        if ch["amount"] is not None:
            cur["amount"] = ch["amount"]
        cur["updated_at"] = ch["changed_at"]
    return {
        lid: (lid, r["visitor_id"], r["created_at"], r["amount"], r["closing_reason"], r["status_id"], r["updated_at"])
        for lid, r in state.items()
    }


def test_lead_upsert_matches_sequential_replay(spark, data_dir, tmp_path):
    merged = maintenance.lead_upsert(spark, data_dir, str(tmp_path / "crm"))
    assert merged.columns == list(crm.LEAD_STATE_COLUMNS)
    got = {r[0]: r for r in rows_of(merged)}
    expected = _replay(f"{data_dir}/leads.parquet", f"{data_dir}/lead_changes.parquet")
    assert got.keys() == expected.keys()
    for lid, row in expected.items():
        assert got[lid] == row, lid
    quarantine = spark.read.parquet(str(tmp_path / "crm" / "quarantine"))
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"empty_lead_id", "invalid_op"}


def test_lead_upsert_small_cases(spark):
    t = dt.datetime
    leads = spark.createDataFrame(
        [("v1", "1", t(2024, 1, 1), 0, None, 100), ("v2", "2", t(2024, 1, 1), 0, None, 100)],
        "visitor_id string, lead_id string, created_at timestamp_ntz, amount bigint, closing_reason string, status_id int",
    )
    changes = spark.createDataFrame(
        [
            (1, "1", t(2024, 1, 2), "upsert", 142, 500, "won"),
            (2, "2", t(2024, 1, 2), "delete", None, None, None),
            (3, "2", t(2024, 1, 3), "upsert", 143, None, "lost"),
            (4, "3", t(2024, 1, 4), "upsert", 100, None, None),
            (5, "3", t(2024, 1, 4), "delete", None, None, None),
            (6, "", t(2024, 1, 5), "upsert", 142, 1, None),
            (7, "1", t(2024, 1, 6), "UPD", 143, 0, None),
            (1, "1", t(2024, 1, 2), "upsert", 142, 500, "won"),
        ],
        "change_id long, lead_id string, changed_at timestamp_ntz, op string, status_id int, amount long, closing_reason string",
    )
    valid, invalid = crm.split_changes(changes)
    assert sorted(r.reason for r in invalid.collect()) == ["empty_lead_id", "invalid_op"]
    got = {r.lead_id: tuple(r) for r in crm.merge_changes(leads, valid).collect()}
    assert got == {
        "1": ("1", "v1", t(2024, 1, 1), 500, "won", 142, t(2024, 1, 2)),
        "2": ("2", None, t(2024, 1, 3), None, "lost", 143, t(2024, 1, 3)),
    }


def test_lead_upsert_matches_reference_sql(spark, data_dir, con, tmp_path):
    assert_same_rows(maintenance.lead_upsert(spark, data_dir, str(tmp_path / "crm")), con, LEAD_UPSERT_SQL)
