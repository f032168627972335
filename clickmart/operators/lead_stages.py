"""Lead stages over time: which one was in force at a visit, and how long leads take to buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import LOST_STATUS, PURCHASE_STATUS, ad_channel, ntz_micros
from clickmart.functions.intervals import containing_blocks, covering_blocks
from clickmart.operators.asof import latest_before
from clickmart.operators.crm import base_state, lead_history

# Microseconds from the year 1 to the year 9999, counted from a start before them.
_TIME_BITS = 59
_BEFORE_ALL_TIMES = 2**57


def _place(at: str) -> Column:
    return ntz_micros(at) + _BEFORE_ALL_TIMES


def _after_endings(endings: DataFrame, held: DataFrame) -> DataFrame:
    """The stage that is left when another ends: visitor_id, at, state (with NULLs if there is none).

    Stages and endings meet by visitor and block of time, each block reduced to
    its latest stage first, so a visitor with very many leads makes no pairs.
    """
    asked = endings.select("visitor_id", "at").distinct()
    several = held.join(asked.select("visitor_id").distinct(), "visitor_id", "left_semi")
    until = F.coalesce(_place("valid_to"), F.lit(2**_TIME_BITS))
    latest = (
        several.select("visitor_id", "state", F.explode(covering_blocks(_place("valid_from"), until, _TIME_BITS)).alias("block"))
        .groupBy("visitor_id", "block")
        .agg(F.max("state").alias("state"))
    )
    found = (
        asked.select("visitor_id", "at", F.explode(containing_blocks(_place("at"), _TIME_BITS)).alias("block"))
        .join(latest, ["visitor_id", "block"])
        .groupBy(F.col("visitor_id").alias("_visitor"), F.col("at").alias("_at"))
        .agg(F.max("state").alias("state"))
    )
    nothing = F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in held.schema["state"].dataType.fields))
    return asked.join(found, (F.col("visitor_id") == F.col("_visitor")) & (F.col("at") == F.col("_at")), "left").select(
        "visitor_id", "at", F.coalesce("state", nothing).alias("state")
    )


def visit_lead_stage(sessions: DataFrame, leads: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Every visit with the stage that one of its visitor's leads was in at that time.

    A lead belongs to the visitor of its base state, even after a delete. A state
    of ``lead_history`` is in force from valid_from until just before valid_to; of
    several, the one that began last counts, then the greatest lead_id. Columns:
    visitor_id, visit_date, source, medium, campaign, lead_id, status_id,
    state_since; the last three are NULL if no state is in force.

    The state that began last before a visit is in force unless its lead was
    deleted since. So the times of deletes are settled first, as states of their
    own, and then each visit takes the last state before it.
    """
    owners = base_state(leads).filter(F.col("visitor_id").isNotNull()).select("lead_id", "visitor_id")
    state = F.struct(F.col("valid_from").alias("since"), "lead_id", "version", "status_id")
    per_lead = Window.partitionBy("lead_id").orderBy("version")
    held = (
        lead_history(leads, valid_changes)
        .filter(F.col("valid_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
        .withColumn("_next", F.lead("valid_from").over(per_lead))
        .join(owners, "lead_id")
        .select("visitor_id", "valid_from", "valid_to", "_next", state.alias("state"))
    )
    endings = held.filter(F.col("valid_to").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("_next")))
    settled = _after_endings(endings.select("visitor_id", F.col("valid_to").alias("at")), held)
    # At the time of an ending, what was settled for that time covers all that began then, too.
    states = held.select("visitor_id", F.col("valid_from").alias("at"), F.struct(F.lit(0).alias("settled"), "state.*").alias("state")).unionByName(
        settled.select("visitor_id", "at", F.struct(F.lit(1).alias("settled"), "state.*").alias("state"))
    )
    with_leads = owners.select("visitor_id").distinct()
    visits = sessions.select("visitor_id", "visit_date", "source", "medium", "campaign")
    found = latest_before(visits.join(with_leads, "visitor_id", "left_semi").withColumnRenamed("visit_date", "at"), states, "visitor_id")
    tags = ["source", "medium", "campaign"]
    return found.select(
        "visitor_id",
        F.col("at").alias("visit_date"),
        *tags,
        "state.lead_id",
        "state.status_id",
        F.col("state.since").alias("state_since"),
    ).unionByName(visits.join(with_leads, "visitor_id", "left_anti"), allowMissingColumns=True)


def latest_time(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """One row with the latest time that the CRM tables know of: until."""
    times = leads.select(F.col("created_at").alias("at")).unionByName(changes.select(F.col("changed_at").alias("at")))
    return times.agg(F.max("at").alias("until"))


def with_share_left(days: DataFrame, *groups: str) -> DataFrame:
    """``days`` with at_risk and share_left, the Kaplan-Meier estimate of what has not happened yet after each day.

    ``days`` has one row per group and day: day, ended (how many were watched
    until then) and happened (to how many of them it then did).
    """
    per_group = Window.partitionBy(*groups)
    from_last = per_group.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = per_group.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("at_risk", F.sum("ended").over(from_last)).withColumn(
        "share_left", F.product(1 - F.col("happened") / F.col("at_risk")).over(so_far)
    )


def _end_or_latest(end: str, leads: DataFrame, changes: DataFrame) -> Column:
    """A time, or the latest one that the CRM tables know of where it is NULL."""
    until = latest_time(leads, changes).first()["until"]
    return F.coalesce(end, F.lit(until and until.isoformat()).cast("timestamp_ntz"))


def purchase_curve(credited: DataFrame, leads: DataFrame, changes: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Share of credited leads that have bought within so many days of the ad visit (Kaplan-Meier estimate).

    ``credited`` has visit_date and lead_id. A lead counts once, from its earliest
    visit_date to the day it first was a purchase. Other leads, lost and deleted
    ones too, are watched until the latest time in the CRM tables and then leave
    the count, instead of pulling the share down as if they never bought.
    Columns: day, at_risk, purchases, purchased_share.

    The windows run over one row per day.
    """
    touched = credited.filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.min("visit_date").alias("touch"))
    bought = (
        lead_history(leads, valid_changes)
        .filter(F.col("status_id") == PURCHASE_STATUS)
        .groupBy("lead_id")
        .agg(F.min("valid_from").alias("bought_at"))
    )
    end = _end_or_latest("bought_at", leads, changes)
    days = (
        touched.join(bought, "lead_id", "left")
        .groupBy(F.greatest(F.lit(0), F.datediff(F.to_date(end), F.to_date("touch"))).alias("day"))
        .agg(F.count("*").alias("ended"), F.count("bought_at").alias("happened"))
    )
    return (
        with_share_left(days)
        .filter(F.col("happened") > 0)
        .select("day", "at_risk", F.col("happened").alias("purchases"), (1 - F.col("share_left")).alias("purchased_share"))
    )


def stages(history: DataFrame) -> DataFrame:
    """Each lead's stages: lead_id, status_id, since, until (NULL for the one it is in).

    ``history`` is ``lead_history``. Successive states with one status are one
    stage, whatever happens to amount and reason; a delete ends it.
    """
    per_lead = Window.partitionBy("lead_id").orderBy("version")
    same = F.col("status_id").eqNullSafe(F.lag("status_id").over(per_lead)) & (F.col("valid_from") == F.lag("valid_to").over(per_lead))
    return (
        history.withColumn("_begins", F.when(same, 0).otherwise(1))
        .withColumn("_stage", F.sum("_begins").over(per_lead))
        .groupBy("lead_id", "_stage")
        .agg(
            F.first("status_id").alias("status_id"),
            F.min_by("valid_from", "version").alias("since"),
            F.max_by("valid_to", "version").alias("until"),
        )
        .drop("_stage")
    )


def is_open(status_id: str) -> Column:
    """True unless the stage is a purchase or a lost lead; an unknown stage is open."""
    return ~F.coalesce(F.col(status_id).isin(PURCHASE_STATUS, LOST_STATUS), F.lit(False))


_HALF = 0.5 + 1e-9  # allows for rounding


def stage_durations(credited: DataFrame, leads: DataFrame, changes: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """How long leads stay in each open stage, by the ad channel that brought them.

    ``credited`` has lead_id, visit_date and utm_source. A lead's channel is that
    of its earliest credited visit, or NULL if it has none. Columns: channel,
    status_id, stages (how often leads entered it), left_stages (how often they
    left it, deletes included) and median_days.

    A median over the stages that ended would be too short, as slow leads are
    still in theirs. So each stage is watched to its end or to the latest time in
    the CRM tables, and median_days is the first day by which half have left by
    the Kaplan-Meier estimate; NULL if fewer have. Stages with unknown beginning
    are left out. The windows run over one row per channel, stage and day.
    """
    channels = (
        credited.filter(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.min_by(ad_channel("utm_source"), F.struct("visit_date", "utm_source")).alias("channel"))
    )
    end = _end_or_latest("until", leads, changes)
    days = (
        stages(lead_history(leads, valid_changes))
        .filter(F.col("since").isNotNull() & is_open("status_id"))
        .join(channels, "lead_id", "left")
        .groupBy("channel", "status_id", F.greatest(F.lit(0), F.datediff(F.to_date(end), F.to_date("since"))).alias("day"))
        .agg(F.count("*").alias("ended"), F.count("until").alias("happened"))
    )
    return with_share_left(days, "channel", "status_id").groupBy("channel", "status_id").agg(
        F.sum("ended").alias("stages"),
        F.sum("happened").alias("left_stages"),
        F.min(F.when(F.col("share_left") <= _HALF, F.col("day"))).alias("median_days"),
    )
