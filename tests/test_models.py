"""Markov channel attribution and the purchase-propensity model.

Neither has reference SQL: transition counts are checked against a plain
Python walk over every visitor's sorted sessions, the chain solver against a
chain solved by hand, and the model by its AUC on held-out leads.
"""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickmart.operators import markov, propensity
from clickmart.plans import attribution
from clickmart.sources import read_table


def _state(row) -> str:
    if row["medium"] == "organic":
        return "organic"
    if row["medium"] is None:
        return "(unknown)"
    return row["source"] if row["source"] in ("vk", "yandex") else "other_adv_campaign"


def _brute_force_transitions(data_dir: str) -> Counter:
    sessions = [r for r in pq.read_table(f"{data_dir}/sessions.parquet").to_pylist() if r["visitor_id"] is not None]
    buyers = {
        r["visitor_id"]
        for r in pq.read_table(f"{data_dir}/leads.parquet").to_pylist()
        if r["status_id"] == 142 and r["visitor_id"] is not None
    }

    def key(r):
        return (
            r["visit_date"] is None, r["visit_date"] or 0,
            r["source"] is None, r["source"] or "",
            r["medium"] is None, r["medium"] or "",
            r["campaign"] is None, r["campaign"] or "",
        )

    paths: dict[str, list] = {}
    for r in sessions:
        paths.setdefault(r["visitor_id"], []).append(r)
    counts: Counter = Counter()
    for visitor, rows in paths.items():
        states = [_state(r) for r in sorted(rows, key=key)]
        counts[("start", states[0])] += 1
        for a, b in zip(states, states[1:]):
            counts[(a, b)] += 1
        counts[(states[-1], "conversion" if visitor in buyers else "null")] += 1
    return counts


@pytest.mark.parametrize("slices", [1, 7, 53])
def test_transition_counts_match_brute_force(spark, data_root, slices):
    data_dir = os.path.join(data_root, "sf0.01")
    got = markov.transition_counts(read_table(spark, data_dir, "sessions"), read_table(spark, data_dir, "leads"), slices)
    assert {(r.from_state, r.to_state): r.transitions for r in got.collect()} == dict(_brute_force_transitions(data_dir))


def test_chain_solver_on_a_hand_solved_chain():
    # start -> a (always); a -> conversion 1/2, a -> b 1/2; b -> conversion 1/4, b -> null 3/4.
    table = pd.DataFrame(
        [("start", "a", 4), ("a", "conversion", 2), ("a", "b", 2), ("b", "conversion", 1), ("b", "null", 3)],
        columns=["from_state", "to_state", "transitions"],
    )
    assert markov.conversion_probability(table, None) == pytest.approx(0.5 + 0.5 * 0.25)
    assert markov.conversion_probability(table, "b") == pytest.approx(0.5)
    assert markov.conversion_probability(table, "a") == pytest.approx(0.0)


def test_markov_credit_sums_to_conversions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = attribution.markov_channel_attribution(spark, data_dir).collect()
    buyers = _brute_force_transitions(data_dir)
    conversions = sum(n for (a, b), n in buyers.items() if b == "conversion")
    assert sum(r.credited_conversions for r in rows) == pytest.approx(conversions)
    assert sum(r.share for r in rows) == pytest.approx(1.0)
    assert all(0 <= r.removal_effect <= 1 for r in rows)


def test_propensity_beats_chance_on_held_out_leads(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    credited = attribution.attributed_leads(spark, data_dir)
    model = propensity.train(credited)
    holdout = propensity.features(credited).filter(F.col("label").isNotNull() & propensity.is_holdout())
    assert holdout.count() >= 500
    assert propensity.holdout_auc(model, credited) >= 0.55
    scores = propensity.score(model, credited)
    assert scores.count() == credited.select("lead_id").distinct().count()
    bounds = scores.agg(F.min("p_purchase"), F.max("p_purchase")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
