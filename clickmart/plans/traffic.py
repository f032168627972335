"""Traffic jobs over the session log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import traffic
from clickmart.sources import read_table


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sessions")


def visits_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visits, organic included, per main traffic source."""
    return traffic.visits_per_source(_sessions(spark, data_dir))


def paid_visits_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid visits per main traffic source."""
    return traffic.visits_per_source(_sessions(spark, data_dir), paid_only=True)


def weekly_paid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid sessions per ISO week and ad channel."""
    return traffic.paid_visits_by_period(_sessions(spark, data_dir), "week")


def daily_paid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid sessions per calendar day and ad channel."""
    return traffic.paid_visits_by_period(_sessions(spark, data_dir), "day")


def daily_visits_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily session counts per named source and organic, side by side."""
    return traffic.daily_visits_wide(_sessions(spark, data_dir))


def cumulative_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of the daily source counts."""
    return traffic.cumulative_visits(traffic.daily_visits_wide(_sessions(spark, data_dir)))


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per day, overall and paid."""
    return traffic.daily_unique_visitors(_sessions(spark, data_dir))


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct visitors per day, overall and paid."""
    return traffic.approx_daily_unique_visitors(_sessions(spark, data_dir))


def paid_organic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily paid and organic session counts."""
    return traffic.paid_organic_correlation(_sessions(spark, data_dir))


def utm_tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags spelled several ways in the session log."""
    return traffic.utm_tag_variants(_sessions(spark, data_dir))


def approx_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag triples carrying at least one percent of paid sessions."""
    return traffic.frequent_campaigns(_sessions(spark, data_dir), 0.01)


def weekly_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visitors who come back so many weeks after their first visit."""
    return traffic.weekly_visitor_retention(_sessions(spark, data_dir))
