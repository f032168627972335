"""Reports and lead statuses against plain Python over all rows, odd ones included."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from clickmart.plans import attribution, dashboard, traffic
from clickmart.sources import read_inputs
from tests.helpers import rows_of


class Tables:
    def __init__(self, spark, folder: str):
        inputs = read_inputs(spark, folder)
        self.folder = folder
        self.sessions, self.leads = inputs.sessions.collect(), inputs.leads.collect()
        self.mart = dashboard.campaign_daily(spark, folder).collect()
        self.paid = [r for r in self.sessions if r.medium not in (None, "organic")]
        self.touches: dict = {}
        for r in self.paid:
            own = self.touches.get(r.visitor_id)
            if own is None or _last(r) > _last(own) or _last(r) == _last(own) and _tags(r) < _tags(own):
                self.touches[r.visitor_id] = r
        self.credited = [(t, r) for r in self.leads if (t := self.touches.get(r.visitor_id)) and r.visitor_id and _credits(t, r)]


def _last(r) -> tuple:
    return r.visit_date is None, r.visit_date


def _tags(r) -> list:
    return [(tag is None, (tag or "").encode()) for tag in (r.source, r.medium, r.campaign)]


def _credits(touch, lead) -> bool:
    return None not in (touch.visit_date, lead.created_at) and touch.visit_date <= lead.created_at


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(spark, data_root, request):
    return Tables(spark, f"{data_root}/{request.param}")


def channel(source):
    return source if source in ("vk", "yandex") else "other_adv_campaign"


def week(at):
    return at and "{0:04d}-{1:02d}".format(*at.isocalendar())


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def ratio(n, d):
    if n is None or not d:
        return None
    return float((abs(Decimal(n)) / abs(Decimal(d))).quantize(Decimal("0.01"), ROUND_HALF_UP)) * (1 if n * d >= 0 else -1)


def grouped(rows, key) -> dict:
    groups: dict = {}
    for r in rows:
        groups.setdefault(key(r), []).append(r)
    return groups


def funnel(rows) -> tuple:
    return tuple(total(r[c] for r in rows) for c in ("visitors_count", "leads_count", "purchases_count", "total_cost", "revenue"))


def profit(revenue, cost):
    return None if None in (revenue, cost) else 100 * (revenue - cost)


def same(df, expected) -> None:
    assert sorted(rows_of(df), key=repr) == sorted(expected, key=repr)


def test_traffic(spark, tables):
    named = grouped(tables.paid, lambda r: r.source if r.source in ("vk", "yandex", "google") else "other sources")
    same(traffic.paid_visits_per_source(spark, tables.folder), [(s, sum(r.visitor_id is not None for r in rows)) for s, rows in named.items()])
    days = grouped([r for r in tables.sessions if r.visit_date], lambda r: r.visit_date.date())
    people = {day: ({r.visitor_id for r in rows} - {None}, {r.visitor_id for r in rows if r.medium not in (None, "organic")} - {None}) for day, rows in days.items()}
    same(traffic.daily_unique_visitors(spark, tables.folder), [(day, len(rows), *map(len, people[day])) for day, rows in days.items()])


def test_tag_variants(spark, tables):
    expected = []
    for column in ("source", "medium", "campaign"):
        for plain, rows in grouped([r for r in tables.sessions if r[column] is not None], lambda r: r[column].strip().lower()).items():
            spellings = sorted({r[column] for r in rows}, key=str.encode)
            if len(spellings) > 1:
                expected.append((column, plain, tuple(spellings), len(rows)))
    same(traffic.utm_tag_variants(spark, tables.folder), expected)


def test_mart_reports(spark, tables):
    days, campaigns, weeks = [], [], []
    for (source, day), rows in grouped(tables.mart, lambda r: (channel(r.utm_source), r.visit_date)).items():
        visitors, leads, purchases, cost, revenue = funnel(rows)
        costs = [ratio(cost, n) for n in (visitors, leads, purchases)]
        days.append((source, day, visitors, leads, purchases, cost, revenue, *costs, ratio(profit(revenue, cost), cost)))
    for tags, rows in grouped(tables.mart, lambda r: (r.utm_source, r.utm_medium, r.utm_campaign)).items():
        *counts, cost, revenue = funnel(rows)
        campaigns.append((*tags, len(rows), *counts, cost, revenue, ratio(profit(revenue, cost), cost)))
    for key, rows in grouped(tables.mart, lambda r: (week(r.visit_date), channel(r.utm_source))).items():
        weeks.append((*key, *funnel(rows)))
    same(dashboard.channel_daily_unit_costs(spark, tables.folder), days)
    same(dashboard.campaign_summary(spark, tables.folder), campaigns)
    same(dashboard.weekly_channel_funnel(spark, tables.folder), weeks)


def lag(start, end) -> int:
    short = end.day < start.day
    months = 12 * (end.year - start.year) + end.month - start.month - short
    return 30 * months + end.day - start.day + short * calendar.monthrange(start.year, start.month)[1]


def test_purchase_lags_and_cohorts(spark, tables):
    bought = [(channel(t.source), lag(t.visit_date, r.created_at)) for t, r in tables.credited if r.status_id == 142]
    same(attribution.purchase_lag_by_channel(spark, tables.folder), [(*key, bought.count(key)) for key in set(bought)])
    own = grouped(tables.credited, lambda pair: pair[0].visitor_id)
    expected = []
    known = [t for visitor, t in tables.touches.items() if visitor is not None]
    for key, touches in grouped(known, lambda t: (week(t.visit_date), channel(t.source))).items():
        leads = [[r for _, r in own.get(t.visitor_id, [])] for t in touches]
        converted, flat = sum(map(bool, leads)), [r for rows in leads for r in rows]
        expected.append((*key, len(touches), converted, len(flat), sum(r.status_id == 142 for r in flat), ratio(100 * converted, len(touches))))
    same(attribution.touch_week_cohorts(spark, tables.folder), expected)


def status(tables, lead) -> str:
    touch = tables.touches.get(lead.visitor_id)
    if lead.visitor_id is None or lead.created_at is None:
        return "missing_key"
    if touch is None:
        return "no_paid_touch"
    if touch.visit_date is None:
        return "missing_key"
    return "attributed" if touch.visit_date <= lead.created_at else "before_touch"


def test_lead_statuses(spark, tables):
    same(attribution.lead_attribution_status(spark, tables.folder), [(r.visitor_id, r.lead_id, r.created_at, status(tables, r)) for r in tables.leads])
    expected = []
    for name, rows in grouped(tables.leads, lambda r: status(tables, r)).items():
        bought = [r for r in rows if r.status_id == 142]
        expected.append((name, len(rows), len(bought), total(r.amount for r in rows), total(r.amount for r in bought)))
    same(attribution.lead_attribution_summary(spark, tables.folder), expected)


def test_visitor_paths(spark, tables):
    buyers = {r.visitor_id for r in tables.leads if r.status_id == 142}
    expected = []
    for visitor, rows in grouped([r for r in tables.sessions if r.visitor_id is not None], lambda r: r.visitor_id).items():
        rows.sort(key=lambda r: (r.visit_date is None, r.visit_date and r.visit_date.isoformat(timespec="microseconds"), _tags(r)))
        path = ["organic" if r.medium == "organic" else "(unknown)" if r.medium is None else "(none)" if r.source is None else r.source for r in rows]
        expected.append((visitor, len(rows), tuple(path), visitor in buyers))
    same(attribution.visitor_paths(spark, tables.folder), expected)


def test_models_side_by_side(spark, tables):
    """Each model's column adds up to its own purchases, and last-click credit is that of the listed pairs."""
    rows = attribution.attribution_model_comparison(spark, tables.folder).collect()
    bought = grouped([(t, r) for t, r in tables.credited if r.status_id == 142], lambda pair: (pair[0].source, pair[0].medium, pair[0].campaign))
    found = {tuple(r)[:3]: (r.last_click_purchases, r.last_click_revenue) for r in rows if r.last_click_purchases}
    assert found == {tags: (len(own), total(r.amount for _, r in own)) for tags, own in bought.items()}
    first = [r for r in attribution.first_paid_touch_leads(spark, tables.folder).collect() if r.status_id == 142]
    linear = attribution.linear_attribution_by_campaign(spark, tables.folder).collect()
    assert sum(r.first_click_purchases or 0 for r in rows) == len(first)
    assert sum(r.linear_purchases or 0 for r in rows) == pytest.approx(sum(r.credited_purchases for r in linear))


def test_spend_side_by_side(spark, tables):
    inputs, sums = read_inputs(spark, tables.folder), {}
    for place, feed in enumerate((inputs.vk_ads, inputs.ya_ads)):
        for tags, rows in grouped(feed.collect(), lambda r: (r.utm_source, r.utm_medium, r.utm_campaign, r.campaign_date.date())).items():
            sums.setdefault(tags, [None, None])[place] = total(r.daily_spent for r in rows)
    same(dashboard.daily_spend_side_by_side(spark, tables.folder), [(*tags, *own) for tags, own in sums.items()])


def test_weekly_visitor_retention(spark, tables):
    cohorts: dict = {}
    for visits in grouped((r for r in tables.sessions if r.visitor_id is not None and r.visit_date), lambda r: r.visitor_id).values():
        source = min(visits, key=lambda r: (r.visit_date, r.source is not None, (r.source or "").encode())).source
        source = source if source in ("vk", "yandex", "google") else "other sources"
        weeks = {r.visit_date.date() - dt.timedelta(r.visit_date.weekday()) for r in visits}
        cohorts.setdefault((min(weeks), source), []).append(weeks)
    expected = [
        (first, source, n, len(members), back, ratio(100 * back, len(members)))
        for (first, source), members in cohorts.items()
        for n in range(60)
        if (back := sum(first + dt.timedelta(7 * n) in weeks for weeks in members))
    ]
    assert sorted(rows_of(traffic.weekly_visitor_retention(spark, tables.folder))) == sorted(expected)
