"""The dashboard's 18 headline KPIs as name/value rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions import rounded_ratio

# KPI names, in report order.
KPI_NAMES = (
    "all_visits",
    "paid_visitors",
    "leads",
    "purchases",
    "visitor_to_lead_pct",
    "lead_to_purchase_pct",
    "spend",
    "spend_vk",
    "spend_yandex",
    "revenue",
    "revenue_vk",
    "revenue_yandex",
    "cpu",
    "cpl",
    "cppu",
    "roi_pct",
    "roi_vk_pct",
    "roi_yandex_pct",
)

_TOTALS = ("all_visits", "V", "L", "P", "C", "Cv", "Cy", "R", "Rv", "Ry")


def visit_count(sessions: DataFrame) -> DataFrame:
    """One row: all_visits = session rows with a known visitor."""
    return sessions.agg(F.count("visitor_id").alias("all_visits"))


def kpi_totals_from(mart: DataFrame, visits: DataFrame) -> DataFrame:
    """One row of the additive totals behind the KPIs.

    ``visits`` is the one-row visit count. It and the mart sums are two
    one-row aggregates, stacked with a union and folded by a second global
    aggregate, so no join of any kind is needed. Spend covers only 'vk' and
    'yandex' while revenue and the funnel cover every channel.
    """
    src, cost, rev = F.col("utm_source"), F.col("total_cost"), F.col("revenue")
    mart_sums = mart.agg(
        F.lit(None).cast("long").alias("all_visits"),
        F.sum("visitors_count").alias("V"),
        F.sum("leads_count").alias("L"),
        F.sum("purchases_count").alias("P"),
        F.sum(F.when(src.isin("vk", "yandex"), cost)).alias("C"),
        F.sum(F.when(src == "vk", cost)).alias("Cv"),
        F.sum(F.when(src == "yandex", cost)).alias("Cy"),
        F.sum(rev).alias("R"),
        F.sum(F.when(src == "vk", rev)).alias("Rv"),
        F.sum(F.when(src == "yandex", rev)).alias("Ry"),
    )
    counted = visits.select(
        F.col("all_visits").cast("long").alias("all_visits"), *[F.lit(None).cast("long").alias(c) for c in _TOTALS[1:]]
    )
    return counted.unionByName(mart_sums).agg(*[F.max(c).alias(c) for c in _TOTALS])


def kpi_rows(totals: DataFrame) -> DataFrame:
    """The 18 KPIs from the one-row totals, as rows of (parameter, value double).

    Ratios are exact and rounded half away from zero (percentages to 2
    places, unit costs to whole roubles); a zero or NULL divisor gives NULL.
    """
    c = F.col
    values = {
        "all_visits": c("all_visits"),
        "paid_visitors": c("V"),
        "leads": c("L"),
        "purchases": c("P"),
        "visitor_to_lead_pct": rounded_ratio(c("L") * 100, "V", 2),
        "lead_to_purchase_pct": rounded_ratio(c("P") * 100, "L", 2),
        "spend": c("C"),
        "spend_vk": c("Cv"),
        "spend_yandex": c("Cy"),
        "revenue": c("R"),
        "revenue_vk": c("Rv"),
        "revenue_yandex": c("Ry"),
        "cpu": rounded_ratio("C", "V", 0),
        "cpl": rounded_ratio("C", "L", 0),
        "cppu": rounded_ratio("C", "P", 0),
        "roi_pct": rounded_ratio((c("R") - c("C")) * 100, "C", 2),
        "roi_vk_pct": rounded_ratio((c("Rv") - c("Cv")) * 100, "Cv", 2),
        "roi_yandex_pct": rounded_ratio((c("Ry") - c("Cy")) * 100, "Cy", 2),
    }
    wide = totals.select(*[values[name].cast("double").alias(name) for name in KPI_NAMES])
    return wide.unpivot([], list(KPI_NAMES), "parameter", "value")


def kpi_summary(mart: DataFrame, sessions: DataFrame) -> DataFrame:
    """The 18 KPIs over a mart and its session log: always 18 (parameter, value) rows."""
    return kpi_rows(kpi_totals_from(mart, visit_count(sessions)))
