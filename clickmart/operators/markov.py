"""Data-driven multi-touch attribution: removal effects in a Markov chain of channels.

Each visitor's sessions, in time order, form a path of channel states that
starts at 'start' and ends in 'conversion' (the visitor has a purchase) or
'null'. Transition counts give a Markov chain; the probability of reaching
'conversion' from 'start' solves a small linear system. Removing a channel
(sending every transition into it to 'null') lowers that probability; the
relative drop is the channel's removal effect, and conversions are credited
to channels in proportion to their effects.

Scale: consecutive-step pairs need each visitor's sessions in order, but a
window partitioned by visitor would send one huge visitor (a robot) to a
single task. Instead the sessions are range-partitioned on (visitor, time,
tags), which splits even one visitor's history across many tasks; each task
counts the pairs inside its slice, and the few pairs that straddle two
slices are rebuilt from each slice's first and last step. The transition
table has at most (channels + 2)^2 rows, so solving the chain is tiny.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import PURCHASE_STATUS, ad_channel
from clickmart.session import work_dir

START, CONVERSION, NULL = "start", "conversion", "null"
# Channel states: the ad channel of a paid visit, organic search, or an unknown medium.
ORGANIC_STATE = "organic"
UNKNOWN_STATE = "(unknown)"

_ORDER = ["visitor_id", "_undated", "visit_date", "_sn", "source", "_mn", "medium", "_cn", "campaign"]


def channel_state():
    medium = F.col("medium")
    return (
        F.when(medium == "organic", F.lit(ORGANIC_STATE))
        .when(medium.isNull(), F.lit(UNKNOWN_STATE))
        .otherwise(ad_channel("source"))
    )


def _steps(sessions: DataFrame) -> DataFrame:
    """Sessions of known visitors with their state and a total order key."""
    return sessions.filter(F.col("visitor_id").isNotNull()).select(
        "visitor_id",
        F.col("visit_date").isNull().alias("_undated"),
        "visit_date",
        F.col("source").isNull().alias("_sn"),
        "source",
        F.col("medium").isNull().alias("_mn"),
        "medium",
        F.col("campaign").isNull().alias("_cn"),
        "campaign",
        channel_state().alias("state"),
    )


def _slice_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count consecutive same-visitor state pairs in one sorted slice; list each visitor's first and last state.

    A visitor that spans batches gets a row for each, numbered in n.
    """
    columns = ["kind", "visitor_id", "from_state", "to_state", "n", "part"]
    counts: dict[tuple[str, str], int] = {}
    last = None
    for number, pdf in enumerate(batches):
        if pdf.empty:
            continue
        vis = pdf["visitor_id"].to_numpy()
        st = pdf["state"].to_numpy()
        if last is not None and last[0] == vis[0]:
            counts[(last[1], st[0])] = counts.get((last[1], st[0]), 0) + 1
        same = vis[1:] == vis[:-1]
        if same.any():
            pairs = pd.DataFrame({"f": st[:-1][same], "t": st[1:][same]}).value_counts()
            for (f, t), n in pairs.items():
                counts[(f, t)] = counts.get((f, t), 0) + int(n)
        last = (vis[-1], st[-1])
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        ends = np.append(starts[1:], len(vis)) - 1
        own = {"kind": "path", "visitor_id": vis[starts], "from_state": st[starts], "to_state": st[ends]}
        yield pd.DataFrame({**own, "n": number, "part": int(pdf["_part"].iloc[0])}, columns=columns)
    yield pd.DataFrame([("pair", None, f, t, n, None) for (f, t), n in counts.items()], columns=columns)


def transition_counts(sessions: DataFrame, leads: DataFrame, slices: int | None = None) -> DataFrame:
    """Counts of (from_state, to_state) over all visitor paths, start and end included."""
    steps = _steps(sessions)
    n = slices or steps.sparkSession.sparkContext.defaultParallelism
    ordered = (
        steps.repartitionByRange(n, *_ORDER)
        .sortWithinPartitions(*_ORDER)
        .select("visitor_id", "state", F.spark_partition_id().alias("_part"))
    )
    pieces = ordered.mapInPandas(
        _slice_pairs, "kind string, visitor_id string, from_state string, to_state string, n long, part int"
    )
    work_dir(steps.sparkSession)
    # Range bounds are sampled anew in every run, so both uses below must see one set of slices.
    pieces = pieces.checkpoint()
    inner = pieces.filter(F.col("kind") == "pair").select("from_state", "to_state", "n")
    place = F.struct("part", "n")
    stretches = pieces.filter(F.col("kind") == "path")
    # A visitor's slices follow each other, so its pairs across slices are each last state with the next first one.
    by_slice = stretches.groupBy("visitor_id", "part").agg(
        F.min_by("from_state", "n").alias("_first"), F.max_by("to_state", "n").alias("_last")
    )
    in_order = Window.partitionBy("visitor_id").orderBy("part")
    straddling = by_slice.select(
        F.lag("_last").over(in_order).alias("from_state"), F.col("_first").alias("to_state"), F.lit(1).cast("long").alias("n")
    ).filter(F.col("from_state").isNotNull())
    # Start and end of each path, from the same slices.
    buyers = (
        leads.filter((F.col("status_id") == PURCHASE_STATUS) & F.col("visitor_id").isNotNull())
        .select(F.col("visitor_id").alias("_buyer"))
        .distinct()
    )
    ends = stretches.groupBy("visitor_id").agg(F.min_by("from_state", place).alias("_first"), F.max_by("to_state", place).alias("_last"))
    ends = ends.join(buyers, F.col("visitor_id") == F.col("_buyer"), "left")
    starts = ends.select(F.lit(START).alias("from_state"), F.col("_first").alias("to_state"), F.lit(1).cast("long").alias("n"))
    finals = ends.select(
        F.col("_last").alias("from_state"),
        F.when(F.col("_buyer").isNotNull(), F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("to_state"),
        F.lit(1).cast("long").alias("n"),
    )
    return (
        inner.unionByName(straddling)
        .unionByName(starts)
        .unionByName(finals)
        .groupBy("from_state", "to_state")
        .agg(F.sum("n").alias("transitions"))
    )


def conversion_probability(table: pd.DataFrame, removed: str | None) -> float:
    """P(reach 'conversion' from 'start'), with ``removed`` sent to 'null'.

    Every path ends, so the chain has one exact solution, however slowly it mixes.
    """
    states = sorted(set(table["from_state"]) | set(table["to_state"]))
    idx = {s: i for i, s in enumerate(states)}
    m = np.zeros((len(states), len(states)))
    for f, t, n in table[["from_state", "to_state", "transitions"]].itertuples(index=False):
        m[idx[f], idx[t]] += n
    totals = m.sum(axis=1, keepdims=True)
    p = np.divide(m, totals, out=np.zeros_like(m), where=totals > 0)
    if removed is not None and removed in idx:
        p[:, idx[removed]] = 0.0
        p[idx[removed], :] = 0.0
    if CONVERSION not in idx or START not in idx:
        return 0.0
    conv = idx[CONVERSION]
    p[conv, :] = 0.0
    reached = np.linalg.solve(np.eye(len(states)) - p, np.eye(len(states))[conv])
    return float(reached[idx[START]])


def _removal_effects(table: pd.DataFrame) -> pd.DataFrame:
    channels = sorted((set(table["from_state"]) | set(table["to_state"])) - {START, CONVERSION, NULL})
    conversions = float(table.loc[table["to_state"] == CONVERSION, "transitions"].sum())
    base = conversion_probability(table, None)
    effects = {c: (1.0 - conversion_probability(table, c) / base) if base > 0 else 0.0 for c in channels}
    total = sum(effects.values())
    visits = {c: int(table.loc[table["to_state"] == c, "transitions"].sum()) for c in channels}
    return pd.DataFrame(
        {
            "channel": channels,
            "visits": [visits[c] for c in channels],
            "removal_effect": [effects[c] for c in channels],
            "share": [effects[c] / total if total > 0 else 0.0 for c in channels],
            "credited_conversions": [conversions * effects[c] / total if total > 0 else 0.0 for c in channels],
        }
    )


MARKOV_SCHEMA = "channel string, visits long, removal_effect double, share double, credited_conversions double"


def markov_channel_attribution(sessions: DataFrame, leads: DataFrame, slices: int | None = None) -> DataFrame:
    """Channel credit from removal effects; one row per channel state.

    visits counts steps entering the channel; share sums to 1 and
    credited_conversions to the number of converting visitors.
    """
    counts = transition_counts(sessions, leads, slices)
    return counts.groupBy(F.lit(1).alias("_chain")).applyInPandas(
        lambda pdf: _removal_effects(pdf), MARKOV_SCHEMA
    )
