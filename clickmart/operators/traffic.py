"""Traffic reports over the session log.

"Visitors" in these reports are session rows with a known visitor id, not
distinct people, except in the unique-visitor reports that say so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import ad_channel, is_organic, is_paid, iso_week, plain_spelling, rounded_ratio, traffic_source

SOURCE_COLUMNS = ("vk_visits", "ya_visits", "google_visits", "other_visits", "organic_visits")


def session_rollup(sessions: DataFrame) -> DataFrame:
    """Session rows with a known visitor per calendar day, raw source and paid/organic flags.

    Every traffic chart is a sum over this table, which has at most a few
    rows per day and source, so a dashboard refresh scans the session log
    once for all of them. The count is combined map-side before the shuffle.
    Columns: visit_date (date), source, paid, organic (NULL for a NULL
    medium), visits.
    """
    return sessions.groupBy(
        F.to_date("visit_date").alias("visit_date"),
        "source",
        is_paid("medium").alias("paid"),
        is_organic("medium").alias("organic"),
    ).agg(F.count("visitor_id").alias("visits"))


def _visits_where(cond) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("visits"))), F.lit(0)).cast("long")


def rollup_visits_per_source(rollup: DataFrame, paid_only: bool = False) -> DataFrame:
    """``visits_per_source`` summed from a ``session_rollup``."""
    rows = rollup.filter(F.col("paid")) if paid_only else rollup
    return rows.groupBy(traffic_source("source").alias("source")).agg(
        F.sum("visits").cast("long").alias("visitors_count")
    )


def rollup_paid_visits_by_period(rollup: DataFrame, period: str = "day") -> DataFrame:
    """``paid_visits_by_period`` summed from a ``session_rollup``."""
    if period == "day":
        key, name = F.col("visit_date"), "visit_date"
    elif period == "week":
        key, name = iso_week("visit_date"), "week_no"
    else:
        raise ValueError(f"period must be 'day' or 'week', not {period!r}")
    agg = (
        rollup.filter(F.col("paid"))
        .groupBy(key.alias(name), ad_channel("source").alias("smc"))
        .agg(F.sum("visits").cast("long").alias("visitors_count"))
    )
    return agg.select(name, "visitors_count", "smc").orderBy(
        F.col(name).asc_nulls_last(), F.col("visitors_count").desc_nulls_first(), F.col("smc").asc_nulls_last()
    )


def rollup_daily_visits_wide(rollup: DataFrame) -> DataFrame:
    """``daily_visits_wide`` summed from a ``session_rollup``."""
    s = F.col("source")
    return (
        rollup.groupBy("visit_date")
        .agg(
            _visits_where(s == "vk").alias("vk_visits"),
            _visits_where(s == "yandex").alias("ya_visits"),
            _visits_where(s == "google").alias("google_visits"),
            _visits_where(s.isNotNull() & ~s.isin("vk", "yandex", "google")).alias("other_visits"),
            _visits_where(F.col("organic")).alias("organic_visits"),
        )
        .orderBy(F.col("visit_date").asc_nulls_last())
    )


def rollup_visit_count(rollup: DataFrame) -> DataFrame:
    """One row: all_visits = session rows with a known visitor, from a ``session_rollup``."""
    return rollup.agg(F.coalesce(F.sum("visits"), F.lit(0)).cast("long").alias("all_visits"))


def visits_per_source(sessions: DataFrame, paid_only: bool = False) -> DataFrame:
    """Session rows per main source ('vk', 'yandex', 'google', else 'other sources').

    With ``paid_only`` only paid visits count. Columns: source, visitors_count.
    """
    return rollup_visits_per_source(session_rollup(sessions), paid_only)


def paid_visits_by_period(sessions: DataFrame, period: str = "day") -> DataFrame:
    """Paid session rows per period and ad channel.

    ``period`` is 'day' (calendar date, column visit_date) or 'week' (ISO
    'YYYY-WW', column week_no). Ordered by period, then count descending.
    Columns: the period, visitors_count, smc.
    """
    return rollup_paid_visits_by_period(session_rollup(sessions), period)


def daily_visits_wide(sessions: DataFrame) -> DataFrame:
    """Daily session rows for vk, yandex, google, other sources and organic side by side.

    A NULL source counts in no source column; organic_visits tests the medium
    and so overlaps the source columns. NULL times form one row.
    """
    return rollup_daily_visits_wide(session_rollup(sessions))


def running_totals(daily: DataFrame, order_col: str, columns: dict[str, str]) -> DataFrame:
    """Add running sums ``{new_name: column}`` ordered by ``order_col`` (NULLs last).

    All input columns are kept.

    Peers of the order value share one total, like SQL's default RANGE frame.
    The input has one row per period, so the single-partition window runs
    over a few thousand rows at most.
    """
    w = Window.orderBy(F.col(order_col).asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(*daily.columns, *[F.sum(src).over(w).alias(new) for new, src in columns.items()])


def cumulative_visits(daily_wide: DataFrame) -> DataFrame:
    """Running totals of the daily source counts; the NULL date row carries grand totals."""
    totals = {
        "total_vk": "vk_visits",
        "total_ya": "ya_visits",
        "total_google": "google_visits",
        "total_other": "other_visits",
        "total_organic": "organic_visits",
    }
    return (
        running_totals(daily_wide, "visit_date", totals)
        .select("visit_date", *totals)
        .orderBy(F.col("visit_date").asc_nulls_last())
    )


def _per_day_visitor(sessions: DataFrame) -> DataFrame:
    """One row per (day, visitor) with its session count and whether any was paid.

    Collapsing to (day, visitor) first is a map-side-combined aggregation, so
    a visitor with a huge number of sessions never reaches the shuffle whole.
    """
    return (
        sessions.filter(F.col("visit_date").isNotNull())
        .groupBy(F.to_date("visit_date").alias("visit_date"), "visitor_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(is_paid("medium").cast("int")).alias("_paid"),
        )
    )


def daily_unique_visitors(sessions: DataFrame) -> DataFrame:
    """Per day: session rows, distinct visitors and distinct paid visitors (exact)."""
    per = _per_day_visitor(sessions)
    return per.groupBy("visit_date").agg(
        F.sum("_rows").alias("sessions"),
        F.count("visitor_id").alias("unique_visitors"),
        F.count(F.when(F.col("_paid") == 1, F.col("visitor_id"))).alias("paid_unique_visitors"),
    )


def approx_daily_unique_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact session rows and HyperLogLog++ distinct visitor estimates.

    Each estimate is a fixed-size sketch merged across partitions, so memory
    per day does not grow with traffic. ``rsd`` is the sketch's relative
    standard deviation; 0.01 keeps a 5% error bound five deviations away.
    """
    rows = sessions.filter(F.col("visit_date").isNotNull())
    return rows.groupBy(F.to_date("visit_date").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("visitor_id", rsd).alias("unique_visitors"),
        F.approx_count_distinct(F.when(is_paid("medium"), F.col("visitor_id")), rsd).alias("paid_unique_visitors"),
    )


def paid_organic_correlation(sessions: DataFrame) -> DataFrame:
    """Pearson correlation of daily paid and daily organic session counts.

    Dated sessions only. NULL when there are fewer than two days or a series
    has no variance. Columns: days, correlation.
    """
    daily = (
        sessions.filter(F.col("visit_date").isNotNull())
        .groupBy(F.to_date("visit_date").alias("day"))
        .agg(
            F.count(F.when(is_paid("medium"), F.col("visitor_id"))).alias("paid"),
            F.count(F.when(is_organic("medium"), F.col("visitor_id"))).alias("organic"),
        )
    )
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        # corr() fails on a series without variance; the same ratio is NULL here.
        F.try_divide(F.covar_pop("paid", "organic"), F.stddev_pop("paid") * F.stddev_pop("organic")).alias("correlation"),
    )


def utm_tag_variants(sessions: DataFrame) -> DataFrame:
    """Tags spelled several ways (case, white space) in source, medium and campaign.

    A value is normalized by stripping edge white space and lower-casing. One
    row per (column_name, normalized) with more than one raw spelling:
    variants in binary order and the number of session rows holding any.
    """
    cells = sessions.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in ("source", "medium", "campaign")]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.raw")
    spellings = (
        cells.filter(F.col("raw").isNotNull())
        .groupBy("column_name", "raw")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("normalized", plain_spelling("raw"))
    )
    grouped = spellings.groupBy("column_name", "normalized").agg(
        F.sort_array(F.collect_list("raw")).alias("variants"),
        F.sum("_rows").alias("rows"),
    )
    return grouped.filter(F.size("variants") > 1)


def frequent_campaigns(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Tag triples carrying at least ``share`` of all paid session rows.

    Counting per triple is a map-side-combined aggregation whose output is
    one row per distinct triple, so the counts are exact at no extra cost.
    The total is a scalar subquery over those counts, computed once and
    read by every count partition, instead of gathering every triple into
    one window task. Columns: source, medium, campaign, sessions_est.
    """
    counts = (
        sessions.filter(is_paid("medium"))
        .groupBy("source", "medium", "campaign")
        .agg(F.count(F.lit(1)).alias("sessions_est"))
    )
    total = counts.agg(F.sum("sessions_est")).scalar()
    return counts.filter(F.col("sessions_est") >= total * share)


def weekly_visitor_retention(sessions: DataFrame) -> DataFrame:
    """How many visitors come back how many weeks after their first visit, by the source that first brought them.

    Visitors who first came in one week (named by its Monday) from one source form
    a cohort; of several first visits at one instant, the smallest source counts,
    NULL first. Columns: first_week, source, weeks_later (from 0), cohort_visitors,
    visitors, visitors_pct. Weeks in which nobody came back have no row. Visits
    without visitor or time are left out.

    A visitor's visits are reduced to its distinct weeks before the shuffle, so a
    robot is as light as anyone else.
    """
    monday = F.trunc(F.to_date("visit_date"), "week")
    visitors = (
        sessions.filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id")
        .agg(F.collect_set(monday).alias("weeks"), F.min(F.struct("visit_date", "source")).alias("first"))
        .select(F.array_min("weeks").alias("first_week"), traffic_source("first.source").alias("source"), F.explode("weeks").alias("week"))
    )
    weeks_later = (F.datediff("week", "first_week") / 7).cast("int")
    counts = visitors.groupBy("first_week", "source", weeks_later.alias("weeks_later")).agg(F.count("*").alias("visitors"))
    # Everyone is there in week 0.
    cohort = F.max("visitors").over(Window.partitionBy("first_week", "source"))
    return counts.select("first_week", "source", "weeks_later", cohort.alias("cohort_visitors"), "visitors").withColumn(
        "visitors_pct", rounded_ratio(F.col("visitors") * 100, "cohort_visitors", 2)
    )
