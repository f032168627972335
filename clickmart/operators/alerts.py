"""What sales and ad teams want to hear of soon: bursts of visits, leads right after an ad visit, stalled leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import is_paid, ntz_micros
from clickmart.operators.lead_stages import is_open, stages

_HALF_HOUR = 30 * 60 * 1_000_000
_HOUR = 2 * _HALF_HOUR
STALLED_DAYS = 7


# --- bursts of visits -----------------------------------------------------------------------


def half_hours(sessions: DataFrame) -> DataFrame:
    """Each visitor's visits summed per half hour: visitor_id, half_hour, first_visit, last_visit, visits, paid_visits.

    Visits within one half hour always belong to the same burst. Rows without visitor or time are left out.
    """
    return (
        sessions.filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id", F.floor(ntz_micros("visit_date") / _HALF_HOUR).alias("half_hour"))
        .agg(
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
            F.count("*").alias("visits"),
            F.count(F.when(is_paid("medium"), 1)).alias("paid_visits"),
        )
    )


def combined_half_hours(summed: DataFrame) -> DataFrame:
    """One row per visitor and half hour from the ``half_hours`` of several parts of the session log.

    Rows are dealt out by visitor, which is also how ``visit_bursts`` needs them.
    """
    return (
        summed.repartition("visitor_id")
        .groupBy("visitor_id", "half_hour")
        .agg(
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
            F.sum("visits").alias("visits"),
            F.sum("paid_visits").alias("paid_visits"),
        )
    )


def visit_bursts(summed: DataFrame) -> DataFrame:
    """Runs of two or more visits of a visitor, each at most 30 minutes after the one before.

    ``summed`` has one row per visitor and half hour, so however busy a visitor is, its
    window has at most 48 rows a day. Columns: visitor_id, first_visit, last_visit, visits, paid_visits.
    """
    in_time = Window.partitionBy("visitor_id").orderBy("half_hour")
    gap = ntz_micros("first_visit") - ntz_micros(F.lag("last_visit").over(in_time))
    begins = F.when(gap <= _HALF_HOUR, 0).otherwise(1)
    return (
        summed.withColumn("_begins", begins)
        .withColumn("_burst", F.sum("_begins").over(in_time))
        .groupBy("visitor_id", "_burst")
        .agg(
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
            F.sum("visits").alias("visits"),
            F.sum("paid_visits").alias("paid_visits"),
        )
        .filter(F.col("visits") > 1)
        .drop("_burst")
    )


# --- leads within an hour of an ad visit ------------------------------------------------------


def ad_instants(sessions: DataFrame) -> DataFrame:
    """Paid visits with one row per visitor and time: visitor_id, visit_date, source, medium, campaign.

    Of several at one time, the smallest source, medium, campaign stays, NULLs last.
    """
    tags = ("source", "medium", "campaign")
    order = F.struct(*(c for tag in tags for c in (F.col(tag).isNull().alias(f"no_{tag}"), F.col(tag))))
    return (
        sessions.filter(is_paid("medium") & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id", "visit_date")
        .agg(F.min(order).alias("_tags"))
        .select("visitor_id", "visit_date", *(f"_tags.{tag}" for tag in tags))
    )


def leads_after_ad_visit(leads: DataFrame, visits: DataFrame) -> DataFrame:
    """The leads left at most an hour after an ad visit of their visitor, with the latest such visit.

    ``visits`` is ``ad_instants``. All columns of ``leads`` stay; visit_date,
    utm_source, utm_medium and utm_campaign are added.

    Each visit is put into its own hour of the clock and the next, and each lead
    into its own. A window over one visitor and hour then sees all visits that can
    count, at most two hours of them.
    """

    def hour(at: str) -> Column:
        return F.floor(ntz_micros(at) / _HOUR)

    own = leads.columns
    visit = F.struct("visit_date", F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"))
    seen = visits.select(
        "visitor_id", F.explode(F.array(hour("visit_date"), hour("visit_date") + 1)).alias("_hour"), F.col("visit_date").alias("_at"), visit.alias("_visit")
    )
    left = leads.filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "*", hour("created_at").alias("_hour"), F.col("created_at").alias("_at"), F.lit(True).alias("_lead")
    )
    up_to_now = Window.partitionBy("visitor_id", "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        seen.unionByName(left, allowMissingColumns=True)
        .withColumn("_latest", F.max("_visit").over(up_to_now))
        .filter(F.col("_lead") & (ntz_micros("created_at") - ntz_micros("_latest.visit_date") <= _HOUR))
        .select(*own, "_latest.*")
    )


# --- stalled leads ------------------------------------------------------------------------------


def long_open_stages(history: DataFrame) -> DataFrame:
    """Open stages that lasted ``STALLED_DAYS`` or have not ended: lead_id, since, status_id, until.

    ``history`` is ``lead_history``. Purchases, lost leads and stages with unknown
    beginning are left out.
    """
    return (
        stages(history)
        .filter(F.col("since").isNotNull() & is_open("status_id") & (F.col("until").isNull() | (F.col("until") >= _stalled_at())))
        .select("lead_id", "since", "status_id", "until")
    )


def _stalled_at() -> Column:
    return F.col("since") + F.expr(f"INTERVAL {STALLED_DAYS} DAYS")


def stalled_leads(stages: DataFrame, latest: Column) -> DataFrame:
    """The stages that lasted ``STALLED_DAYS`` by the ``latest`` known time: lead_id, status_id, since, stalled_at."""
    return stages.filter(F.coalesce("until", latest) >= _stalled_at()).select("lead_id", "status_id", "since", _stalled_at().alias("stalled_at"))
