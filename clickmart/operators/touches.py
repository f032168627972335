"""Choosing the paid visit that gets the credit for a visitor's leads.

All three touch rules are aggregations keyed by visitor. Spark combines them
map-side before the shuffle, so a visitor with millions of sessions (a robot)
reaches the exchange as one partial row per input partition rather than as a
hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import is_paid, ntz_micros

TOUCH_COLUMNS = ("visitor_id", "visit_date", "source", "medium", "campaign")


def _ordered_touch(*time_order: Column, columns: tuple[str, ...] = TOUCH_COLUMNS) -> Column:
    """A session as a struct that sorts by ``time_order``, then by the tags ascending with NULLs last.

    The session's columns are part of what it is ordered by, so each value is shuffled once.
    """
    tags = [part for name in columns[2:] for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    return F.struct(*[part.alias(f"_order_{i}") for i, part in enumerate(time_order)], "visit_date", *tags)


def latest_first(columns: tuple[str, ...] = TOUCH_COLUMNS) -> Column:
    """A paid session as a struct whose smallest value is the last paid touch."""
    return _ordered_touch(F.col("visit_date").isNotNull(), -ntz_micros("visit_date"), columns=columns)


def _pick_per_visitor(paid: DataFrame, ordered: Column, columns: tuple[str, ...] = TOUCH_COLUMNS) -> DataFrame:
    best = paid.groupBy("visitor_id").agg(F.min(ordered).alias("touch"))
    return best.select("visitor_id", *[F.col(f"touch.{c}").alias(c) for c in columns[1:]])


def last_paid_touch(sessions: DataFrame) -> DataFrame:
    """Each visitor's latest paid session, one row per visitor.

    A NULL visit_date ranks above every time; among equal times the smallest
    source, then medium, then campaign wins (NULLs last, binary text order).
    All NULL visitor ids form one group. Repeated rows change nothing.

    Columns: visitor_id, visit_date, source, medium, campaign.
    """
    paid = sessions.filter(is_paid("medium")).select(*TOUCH_COLUMNS)
    return _pick_per_visitor(paid, latest_first())


def last_paid_ad_touch(sessions: DataFrame) -> DataFrame:
    """Each visitor's last paid session with its ad tag (content), one row per visitor.

    The same session as ``last_paid_touch``, with ties on time, source,
    medium and campaign going to the smallest content (NULLs last). Columns:
    visitor_id, visit_date, source, medium, campaign, content.
    """
    columns = (*TOUCH_COLUMNS, "content")
    paid = sessions.filter(is_paid("medium")).select(*columns)
    return _pick_per_visitor(paid, latest_first(columns), columns)


def first_paid_touch(sessions: DataFrame) -> DataFrame:
    """Each visitor's earliest dated paid session (first-click alternative).

    Only non-NULL visitor ids and visit dates take part; ties go to the
    smallest source, medium, campaign, NULLs last.
    """
    paid = (
        sessions.filter(is_paid("medium") & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .select(*TOUCH_COLUMNS)
    )
    return _pick_per_visitor(paid, _ordered_touch())


def last_paid_instant(sessions: DataFrame) -> DataFrame:
    """Each visitor's latest paid instant T (NULL when a paid visit has no time).

    Columns: visitor_id, visit_date. Plain hash aggregation, no tie-break.
    """
    paid = sessions.filter(is_paid("medium"))
    agg = paid.groupBy("visitor_id").agg(
        F.max(F.col("visit_date").isNull().cast("int")).alias("_undated"),
        F.max("visit_date").alias("_latest"),
    )
    return agg.select("visitor_id", F.when(F.col("_undated") == 0, F.col("_latest")).alias("visit_date"))


def last_paid_touch_with_ties(sessions: DataFrame) -> DataFrame:
    """Every session at each visitor's latest paid instant.

    Sessions at that instant return whatever their medium, repeats included,
    so a tie multiplies the visitor's rows. A visitor whose key or instant is
    NULL matches nothing and keeps one row with NULL tags.

    Columns: visitor_id, visit_date, utm_source, utm_medium, utm_campaign.
    """
    instants = last_paid_instant(sessions)
    tagged = sessions.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )
    # A known instant always matches at least the paid session it came from,
    # so an inner join (whose skewed side adaptive execution can split, unlike
    # the sessions side of an outer join) loses no instant; only NULL keys,
    # which match nothing, are added back with NULL tags. NULL keys are
    # dropped on the session side and matched NULL-safely, so no filter is
    # inferred into the instants and both uses of them share one exchange.
    known = tagged.filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        F.col("visitor_id").alias("_sv"), F.col("visit_date").alias("_sd"), "utm_source", "utm_medium", "utm_campaign"
    )
    same = F.col("visitor_id").eqNullSafe(F.col("_sv")) & F.col("visit_date").eqNullSafe(F.col("_sd"))
    matched = instants.join(known, same, "inner").select(
        "visitor_id", "visit_date", "utm_source", "utm_medium", "utm_campaign"
    )
    unmatched = instants.filter(F.col("visitor_id").isNull() | F.col("visit_date").isNull()).select(
        "visitor_id",
        "visit_date",
        *[F.lit(None).cast("string").alias(c) for c in ("utm_source", "utm_medium", "utm_campaign")],
    )
    return matched.unionByName(unmatched)
