"""Stages in force at visits, the purchase curve and Shapley credit, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import permutations

import pytest

from clickmart.operators import attribution as attr
from clickmart.operators import crm, lead_stages, shapley, touches
from clickmart.operators.asof import latest_before
from clickmart.operators.markov import channel_state
from clickmart.plans import attribution as jobs
from clickmart.sources import read_table
from clickmart.sources.schemas import LEAD_CHANGES
from tests.fixtures import leads_df, sessions_df, ts
from tests.helpers import rows_of


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def changes_df(spark, rows):
    full = [(i, lead, ts(at), op, status, amount, None) for i, (lead, at, op, status, amount) in enumerate(rows)]
    return spark.createDataFrame(full, LEAD_CHANGES)


def stages_by_listing(sessions, leads, changes) -> list[tuple]:
    """Each visit with the last stage in force, found by trying all stages of its visitor."""
    owners = {r.lead_id: r.visitor_id for r in crm.base_state(leads).collect()}
    held: dict[str, list] = {}
    for r in crm.lead_history(leads, changes).collect():
        if owners.get(r.lead_id) is not None and r.valid_from is not None:
            held.setdefault(owners[r.lead_id], []).append(r)
    expected = []
    for v in sessions.collect():
        own = [h for h in held.get(v.visitor_id, []) if v.visit_date and h.valid_from <= v.visit_date and (h.valid_to is None or h.valid_to > v.visit_date)]
        best = max(own, key=lambda h: (h.valid_from, h.lead_id), default=None)
        stage = (best.lead_id, best.status_id, best.valid_from) if best else (None, None, None)
        expected.append((v.visitor_id, v.visit_date, v.source, v.medium, v.campaign, *stage))
    return sorted(expected, key=repr)


def test_visit_stage_equals_trying_all_stages(spark, folder):
    sessions, leads, changes = (read_table(spark, folder, name) for name in ("sessions", "leads", "lead_changes"))
    found = sorted((tuple(r) for r in jobs.visit_lead_stage(spark, folder).collect()), key=repr)
    assert found == stages_by_listing(sessions, leads, crm.split_changes(changes)[0])


def test_one_visitor_with_many_leads_and_deletes(spark):
    """A made-up visitor with 40 leads whose changes and deletes fall on few distinct minutes."""
    pick = random.Random(2)

    def minute() -> str:
        return f"2023-06-01 10:{pick.randrange(60):02d}:00"

    leads = leads_df(spark, [("a", str(i), minute(), i, None, i) for i in range(40)] + [("b", "90", minute(), 1, None, 1), (None, "91", minute(), 1, None, 1)])
    changes = changes_df(spark, [(str(pick.randrange(45)), minute(), pick.choice(["upsert", "delete"]), i, None) for i in range(150)])
    sessions = sessions_df(spark, [("a", minute(), "vk", "cpc", str(i)) for i in range(300)] + [("a", None, "vk", "cpc", "x"), ("c", minute(), "vk", "cpc", "x"), (None, minute(), None, None, None)])
    found = sorted((tuple(r) for r in lead_stages.visit_lead_stage(sessions, leads, changes).collect()), key=repr)
    assert found == stages_by_listing(sessions, leads, changes)


def test_a_hot_key_is_cut_into_slices(spark):
    points = spark.range(1000).selectExpr("'k' AS key", "CAST(timestamp_seconds(id) AS timestamp_ntz) AS at", "id")
    states = spark.range(0, 1000, 250).selectExpr("'k' AS key", "CAST(timestamp_seconds(id + 1) AS timestamp_ntz) AS at", "struct(id AS n) AS state")
    found = latest_before(points, states, "key", slices=16).collect()
    assert {r.id: r.state and r.state.n for r in found} == {i: (i - 1) // 250 * 250 if i else None for i in range(1000)}


def test_purchase_curve_by_hand(spark):
    """Made-up leads: bought after 0, 2 and 2 days; lost but watched for 9 days; deleted; bought through a later change."""
    credited = [("1", "01"), ("2", "01"), ("2", "03"), ("3", "02"), ("4", "01"), ("5", "08"), (None, "01"), ("6", "09")]
    leads = leads_df(
        spark,
        [("a", "1", "2023-06-01 23:00:00", 1, None, 142), ("a", "2", "2023-06-03 01:00:00", 1, None, 142), ("a", "3", "2023-06-02 01:00:00", 1, None, 7),
         ("a", "4", "2023-06-02 01:00:00", 1, None, 143), ("a", "5", "2023-06-08 01:00:00", 1, None, 7), ("a", "6", "2023-06-09 01:00:00", 1, None, 7)],
    )
    changes = changes_df(
        spark, [("3", "2023-06-04 01:00:00", "upsert", 142, None), ("3", "2023-06-05 01:00:00", "upsert", 143, None), ("6", "2023-06-10 00:00:00", "delete", None, None)]
    )
    touched = spark.createDataFrame([(lead, ts(f"2023-06-{day} 12:00:00")) for lead, day in credited], "lead_id string, visit_date timestamp_ntz")
    rows = [tuple(r) for r in lead_stages.purchase_curve(touched, leads, changes, changes).orderBy("day").collect()]
    assert rows == [(0, 6, 1, pytest.approx(1 / 6)), (2, 4, 2, pytest.approx(1 - 5 / 6 * 2 / 4))]


def test_purchase_curve_equals_counting_each_day(spark, folder):
    credited = attr.attributed_leads(touches.last_paid_touch(read_table(spark, folder, "sessions")), read_table(spark, folder, "leads"))
    leads, changes = read_table(spark, folder, "leads"), read_table(spark, folder, "lead_changes")
    end = max(*(r.created_at for r in leads.collect() if r.created_at), *(r.changed_at for r in changes.collect()))
    bought: dict[str, dt.datetime] = {}
    for r in crm.lead_history(leads, crm.split_changes(changes)[0]).collect():
        if r.status_id == 142 and r.valid_from:
            bought[r.lead_id] = min(r.valid_from, bought.get(r.lead_id, r.valid_from))
    first: dict[str, dt.datetime] = {}
    for r in credited.collect():
        if r.lead_id is not None:
            first[r.lead_id] = min(r.visit_date, first.get(r.lead_id, r.visit_date))
    times = [(max(0, (bought.get(lead, end).date() - touch.date()).days), lead in bought) for lead, touch in first.items()]
    expected, left = [], 1.0
    for day in sorted({t for t, done in times if done}):
        at_risk, purchases = sum(t >= day for t, _ in times), times.count((day, True))
        left *= 1 - purchases / at_risk
        expected.append((day, at_risk, purchases, pytest.approx(1 - left)))
    assert sorted(tuple(r) for r in jobs.purchase_curve_with_open_leads(spark, folder).collect()) == expected


def test_stage_durations_by_hand(spark):
    """Made-up leads in stage 7: left after 1, 3 and 5 days, one still there after 9; one came back to it after a delete."""
    leads = leads_df(spark, [("a", str(n), "2023-06-01 12:00:00", 1, None, 7) for n in range(1, 5)] + [("a", "5", None, 1, None, 7), ("a", "6", "2023-06-01 12:00:00", 1, None, 142)])
    changes = changes_df(
        spark,
        [("1", "2023-06-02 01:00:00", "upsert", 142, None), ("2", "2023-06-02 01:00:00", "upsert", 7, 5), ("2", "2023-06-04 23:00:00", "delete", None, None),
         ("2", "2023-06-05 01:00:00", "upsert", 7, None), ("3", "2023-06-06 01:00:00", "upsert", 8, None), ("3", "2023-06-10 01:00:00", "upsert", 143, None)],
    )
    credited = spark.createDataFrame(
        [("1", ts("2023-06-01 10:00:00"), "vk"), ("2", ts("2023-06-01 10:00:00"), "vk"), ("2", ts("2023-06-01 11:00:00"), "yandex"),
         ("3", ts("2023-06-01 10:00:00"), "vk"), (None, None, "vk")],
        "lead_id string, visit_date timestamp_ntz, utm_source string",
    )
    found = lead_stages.stage_durations(credited, leads, changes, changes).collect()
    assert sorted((tuple(r) for r in found), key=repr) == [("vk", 7, 4, 3, 3), ("vk", 8, 1, 1, 4), (None, 7, 1, 0, None)]


def test_stage_durations_equal_counting_each_day(spark, folder):
    leads, changes = read_table(spark, folder, "leads"), read_table(spark, folder, "lead_changes")
    end = max(*(r.created_at for r in leads.collect() if r.created_at), *(r.changed_at for r in changes.collect()))
    first: dict[str, tuple] = {}
    for r in jobs.attributed_leads(spark, folder).collect():
        if r.lead_id is not None:
            first[r.lead_id] = min((r.visit_date, r.utm_source or ""), first.get(r.lead_id, (r.visit_date, r.utm_source or "")))
    history: dict[str, list] = {}
    for r in crm.lead_history(leads, crm.split_changes(changes)[0]).orderBy("version").collect():
        own = history.setdefault(r.lead_id, [])
        if own and own[-1][0] == r.status_id and r.valid_from is not None and own[-1][2] == r.valid_from:
            own[-1][2] = r.valid_to
        else:
            own.append([r.status_id, r.valid_from, r.valid_to])
    times: dict[tuple, list] = {}
    for lead, own in history.items():
        source = first[lead][1] if lead in first else None
        channel = source if source in ("vk", "yandex", None) else "other_adv_campaign"
        for status, since, until in own:
            if since is not None and status not in (142, 143):
                days = ((until or end).date() - since.date()).days
                times.setdefault((channel, status), []).append((max(0, days), until is not None))
    expected = []
    for key, watched in times.items():
        left, median = Fraction(1), None
        for day in sorted({t for t, _ in watched}):
            left *= 1 - Fraction(watched.count((day, True)), sum(t >= day for t, _ in watched))
            median = day if median is None and left <= Fraction(1, 2) else median
        expected.append((*key, len(watched), sum(done for _, done in watched), median))
    assert sorted((tuple(r) for r in jobs.lead_stage_durations(spark, folder).collect()), key=repr) == sorted(expected, key=repr)


def test_shapley_credit_equals_averaging_over_all_orders(spark, folder):
    sessions, leads = read_table(spark, folder, "sessions"), read_table(spark, folder, "leads")
    mixes: dict[str, set] = {}
    for r in sessions.filter("visitor_id IS NOT NULL").select("visitor_id", channel_state().alias("channel")).distinct().collect():
        mixes.setdefault(r.visitor_id, set()).add(r.channel)
    buyers = {r.visitor_id for r in leads.filter("status_id = 142").collect()} & mixes.keys()
    visitors, bought = {}, {}
    for visitor, mix in mixes.items():
        mix = frozenset(mix)
        visitors[mix] = visitors.get(mix, 0) + 1
        bought[mix] = bought.get(mix, 0) + (visitor in buyers)

    def expected_purchases(running: frozenset) -> float:
        within = {mix: mix & running for mix in visitors}
        return sum(n * bought.get(within[mix], 0) / visitors.get(within[mix], 1) for mix, n in visitors.items())

    channels = sorted(frozenset().union(*visitors))
    orders = list(permutations(channels))
    credit = dict.fromkeys(channels, 0.0)
    value = {}
    for order in orders:
        for i, channel in enumerate(order):
            for running in (frozenset(order[:i]), frozenset(order[: i + 1])):
                if running not in value:
                    value[running] = expected_purchases(running)
            credit[channel] += (value[frozenset(order[: i + 1])] - value[frozenset(order[:i])]) / len(orders)
    found = jobs.shapley_channel_attribution(spark, folder).collect()
    assert {r.channel: r.credited_conversions for r in found} == pytest.approx(credit)
    assert {r.channel: (r.visitors, r.purchasers) for r in found} == {
        c: (sum(n for m, n in visitors.items() if c in m), sum(n for m, n in bought.items() if c in m)) for c in channels
    }
    assert sum(r.credited_conversions for r in found) == pytest.approx(len(buyers))


def test_shapley_without_purchases(spark):
    sessions = sessions_df(spark, [("a", "2023-06-01 10:00:00", "vk", "cpc", "x"), (None, None, None, None, None)])
    assert rows_of(shapley.shapley_channel_attribution(sessions, leads_df(spark, []))) == [("vk", 1, 0, 0.0)]
