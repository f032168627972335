"""Jobs over a data folder that compare campaigns with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import campaigns, reports
from clickmart.operators.attribution import attributed_leads
from clickmart.operators.touches import last_paid_touch
from clickmart.plans.dashboard import build_mart
from clickmart.sources import fresh_output_dir, read_inputs, read_table


def campaign_totals_by_tag_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel, spend and revenue of the whole period at every level of campaign tags."""
    return reports.totals_by_tag_level(build_mart(read_inputs(spark, data_dir)))


def overlapping_campaign_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days with spend of different campaigns that ran at the same time."""
    inputs = read_inputs(spark, data_dir)
    return campaigns.overlapping_flights(campaigns.campaign_flights(inputs.vk_ads, inputs.ya_ads))


def campaign_flight_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits and leads before, during and after each unbroken run of ad spend."""
    inputs = read_inputs(spark, data_dir)
    credited = attributed_leads(last_paid_touch(inputs.sessions), inputs.leads)
    return campaigns.flight_response(campaigns.campaign_flights(inputs.vk_ads, inputs.ya_ads), inputs.sessions, credited)


def similar_campaign_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign tags so alike that one may be a misspelling of the other."""
    inputs = read_inputs(spark, data_dir)
    return campaigns.similar_tags(campaigns.tag_rows(inputs.sessions, inputs.vk_ads, inputs.ya_ads))


def campaign_audience_overlap(
    spark: SparkSession, data_dir: str, first_day: str | None = None, last_day: str | None = None, summary_dir: str | None = None
) -> DataFrame:
    """Store a summary of each campaign's daily audience and estimate from it how many visitors campaigns share.

    Any other range of days is then answered by ``stored_audience_overlap``, without the session log.
    """
    folder = summary_dir or fresh_output_dir(spark, "daily_audiences")
    campaigns.daily_audiences(read_table(spark, data_dir, "sessions")).write.mode("overwrite").parquet(folder)
    return stored_audience_overlap(spark, folder, first_day, last_day)


def stored_audience_overlap(spark: SparkSession, summary_dir: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """How many visitors each two campaigns share over a range of days, from stored daily summaries."""
    return campaigns.audience_overlap(spark.read.parquet(summary_dir), first_day, last_day)
