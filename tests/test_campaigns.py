"""Comparisons of campaigns against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations, takewhile

import pytest
from pyspark.sql import functions as F

from clickmart.functions.intervals import containing_blocks, covering_blocks
from clickmart.operators import attribution as attr
from clickmart.operators import campaigns, reports, touches
from clickmart.operators.campaigns_sql import CAMPAIGN_TOTALS_BY_TAG_LEVEL_SQL, OVERLAPPING_CAMPAIGN_FLIGHTS_SQL
from clickmart.plans import campaigns as jobs
from clickmart.plans.attribution import attributed_leads
from clickmart.plans.dashboard import campaign_daily
from clickmart.sources import read_inputs
from tests.fixtures import ads_df, leads_df, sessions_df
from tests.helpers import assert_same_rows, duckdb_over, rows_of


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_blocks_match_each_point_with_its_intervals_once(spark):
    intervals = [(a, b) for a in range(17) for b in range(a, 17)]
    covered = spark.createDataFrame(intervals, "a long, b long").select("a", "b", F.explode(covering_blocks("a", "b", 4)).alias("block"))
    points = spark.range(16).select("id", F.explode(containing_blocks("id", 4)).alias("block"))
    found = sorted(tuple(r) for r in covered.join(points, "block").select("a", "b", "id").collect())
    assert found == [(a, b, p) for a, b in intervals for p in range(a, b)]


def test_totals_by_tag_level(spark, folder, tmp_path):
    mart = str(tmp_path / "mart")
    campaign_daily(spark, folder).write.parquet(mart)
    con = duckdb_over(folder)
    con.execute(f"CREATE VIEW campaign_daily AS SELECT * FROM read_parquet('{mart}/*.parquet')")
    assert_same_rows(jobs.campaign_totals_by_tag_level(spark, folder), con, CAMPAIGN_TOTALS_BY_TAG_LEVEL_SQL)
    assert reports.totals_by_tag_level(spark.read.parquet(mart).limit(0)).count() == 0


def test_every_tag_level_adds_up_to_the_grand_total(spark, folder):
    levels = {}
    for r in jobs.campaign_totals_by_tag_level(spark, folder).collect():
        sums = levels.setdefault(tuple(r)[:3], [0] * 5)
        levels[tuple(r)[:3]] = [a + (b or 0) for a, b in zip(sums, tuple(r)[6:])]
    assert len(levels) == 8 and len({tuple(sums) for sums in levels.values()}) == 1


def test_overlapping_flights(spark, folder):
    assert_same_rows(jobs.overlapping_campaign_flights(spark, folder), duckdb_over(folder), OVERLAPPING_CAMPAIGN_FLIGHTS_SQL)


def test_flights_by_hand(spark):
    """x runs on 1-3 June, y on 3 June only, after a correction; z starts with x and ends before y."""
    vk = [(f"2023-06-0{d} 00:00:00", "vk", "cpc", "x", 5) for d in (1, 2, 3)] + [("2023-06-03 23:59:59", "vk", "cpc", "y", 9)]
    ya = [
        ("2023-06-02 00:00:00", "vk", "cpc", "y", 0), ("2023-06-01 00:00:00", "vk", "cpc", "z", 4), ("2023-06-02 00:00:00", "vk", "cpc", "z", 4),
        ("2023-06-02 00:00:00", "vk", "cpc", "z", -4), ("2023-06-01 00:00:00", None, "cpc", "n", 4), ("2023-06-05 00:00:00", "vk", "cpc", "x", None),
    ]
    found = campaigns.overlapping_flights(campaigns.campaign_flights(ads_df(spark, vk), ads_df(spark, ya))).collect()
    assert sorted((r.first_campaign, r.first_start.day, r.first_end.day, r.second_campaign, r.second_start.day, r.second_end.day, r.shared_days) for r in found) == [
        ("x", 1, 3, "y", 3, 3, 1),
        ("x", 1, 3, "z", 1, 1, 1),
    ]


@pytest.mark.parametrize("surroundings", [7, 2])
def test_flight_response_equals_looking_at_each_day(spark, folder, monkeypatch, surroundings):
    monkeypatch.setattr(campaigns, "FLIGHT_SURROUNDINGS", surroundings)
    inputs = read_inputs(spark, folder)
    flights: dict[tuple, list] = {}
    for f in campaigns.campaign_flights(inputs.vk_ads, inputs.ya_ads).collect():
        flights.setdefault(tuple(f)[:3], []).append((f.start, f.end))
    sessions = [r for r in inputs.sessions.select("source", "medium", "campaign", "visit_date").collect() if r.visit_date]
    first, last = (pick(r.visit_date for r in sessions).date() for pick in (min, max))
    visits = Counter((*tuple(r)[:3], r.visit_date.date()) for r in sessions)
    leads = Counter((r.utm_source, r.utm_medium, r.utm_campaign, r.created_at.date()) for r in attributed_leads(spark, folder).collect())

    expected = []
    for tags, runs in flights.items():
        for start, end in runs:
            busy = {day for run in runs for day in days_between(*run)}
            phases = {"during": list(days_between(start, end))}
            for phase, edge, step in (("before", start, -1), ("after", end, 1)):
                near = [edge + dt.timedelta(step * n) for n in range(1, surroundings + 1)]
                phases[phase] = list(takewhile(lambda day: day not in busy, near))
            for phase, days in phases.items():
                days = [day for day in days if first <= day <= last]
                counts = [sum(found[*tags, day] for day in days) for found in (visits, leads)]
                if days:
                    expected.append((*tags, start, end, phase, len(days), *counts, *(int(200 * n / len(days) + 1) // 2 / 100 for n in counts)))
    assert expected and sorted(rows_of(jobs.campaign_flight_response(spark, folder))) == sorted(expected)


def days_between(start: dt.date, end: dt.date):
    return (start + dt.timedelta(n) for n in range((end - start).days + 1))


def test_flight_response_without_visits(spark):
    flights = campaigns.campaign_flights(ads_df(spark, [("2023-06-01 00:00:00", "vk", "cpc", "x", 5)]), ads_df(spark, []))
    credited = attr.attributed_leads(touches.last_paid_touch(sessions_df(spark, [])), leads_df(spark, []))
    assert campaigns.flight_response(flights, sessions_df(spark, []), credited).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def similar(counts: dict[str, int]) -> list[tuple]:
    found = []
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 2 and (distance := edits(a, b)) <= 2:
            rare, common = sorted((a, b), key=lambda t: (counts[t], [-x for x in t.encode()] + [1]))
            found.append((rare, common, distance, counts[rare], counts[common]))
    return sorted(found)


def test_similar_tags_equal_comparing_all(spark):
    long = "летняя_распродажа_" * 4
    tags = ["", "a", "b", "ab", "ba", "abc", "abcd", "ABC", "é", "é", "xyz ", "xyz", "a😀", "😀"]
    tags += [long[:n] for n in range(44, 54)] + [long, long[1:], long[:-1] + "X", "X" + long[:20] + long[22:], long[:30] + "XYZ" + long[30:], long[:5] + "XY" + long[5:]]
    counts = {tag: i % 3 + 1 for i, tag in enumerate(dict.fromkeys(tags))}
    found = campaigns.similar_tags(spark.createDataFrame(list(counts.items()), "tag string, tag_rows long"))
    assert sorted(rows_of(found)) == similar(counts)


def test_similar_tags_of_a_data_folder(spark, folder):
    con = duckdb_over(folder)
    counts = dict(
        con.execute(
            "SELECT tag, count(*) FROM (SELECT campaign AS tag FROM sessions UNION ALL SELECT utm_campaign FROM vk_ads "
            "UNION ALL SELECT utm_campaign FROM ya_ads) WHERE tag IS NOT NULL GROUP BY tag"
        ).fetchall()
    )
    assert sorted(rows_of(jobs.similar_campaign_tags(spark, folder))) == similar(counts)


def test_audiences_are_close_to_exact_counts(spark, folder, tmp_path):
    everyone = jobs.campaign_audience_overlap(spark, folder, summary_dir=str(tmp_path / "days"))
    january = jobs.stored_audience_overlap(spark, str(tmp_path / "days"), "2026-01-01", "2026-01-31")
    con = duckdb_over(folder)
    for found, days in ((everyone, "TRUE"), (january, "visit_date >= '2026-01-01' AND visit_date < '2026-02-01'")):
        audiences: dict[str, set] = {}
        visits = con.execute(
            "SELECT DISTINCT campaign, visitor_id FROM sessions WHERE medium <> 'organic' AND campaign IS NOT NULL "
            f"AND visitor_id IS NOT NULL AND visit_date IS NOT NULL AND {days}"
        ).fetchall()
        for campaign, visitor in visits:
            audiences.setdefault(campaign, set()).add(visitor)
        rows = found.collect()
        names = sorted(audiences, key=str.encode)
        assert sorted((r.campaign_a, r.campaign_b) for r in rows) == sorted(combinations(names, 2))
        for r in rows:
            a, b = audiences[r.campaign_a], audiences[r.campaign_b]
            assert abs(r.audience_a - len(a)) <= 0.05 * len(a) and abs(r.audience_b - len(b)) <= 0.05 * len(b)
            assert abs(r.shared - len(a & b)) <= 0.05 * len(a | b)


def test_large_audiences_stay_within_the_error(spark):
    """Audiences of 200,000 and 150,000 made-up visitors that share 50,000, each seen on two days."""
    days = spark.range(2).select(F.date_add(F.lit("2026-01-01").cast("date"), F.col("id").cast("int")).cast("timestamp_ntz").alias("visit_date"))
    visitors = spark.range(300_000).select(
        F.col("id").cast("string").alias("visitor_id"),
        F.explode(F.expr("filter(array(IF(id < 200000, 'a', NULL), IF(id >= 150000, 'b', NULL)), c -> c IS NOT NULL)")).alias("campaign"),
        F.lit("cpc").alias("medium"),
        F.lit(1).alias("one"),
    )
    visits = visitors.join(days.withColumn("one", F.lit(1)), "one")
    [row] = campaigns.audience_overlap(campaigns.daily_audiences(visits)).collect()
    assert abs(row.audience_a - 200_000) < 10_000 and abs(row.audience_b - 150_000) < 7_500 and abs(row.shared - 50_000) < 15_000
