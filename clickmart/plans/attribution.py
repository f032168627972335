"""Attribution jobs over a data folder: touches, credited leads and their variants.

Every job takes a session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import attribution as attr
from clickmart.operators import crm, lead_stages, markov, propensity, reports, shapley, touches
from clickmart.session import work_dir
from clickmart.sources import read_table


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sessions")


def _leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leads")


def last_paid_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's latest paid session, ties broken by the campaign tags."""
    return touches.last_paid_touch(_sessions(spark, data_dir))


def last_paid_touch_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session at each visitor's latest paid instant."""
    return touches.last_paid_touch_with_ties(_sessions(spark, data_dir))


def attributed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads credited to the one last paid touch of their visitor."""
    sessions = _sessions(spark, data_dir)
    return attr.attributed_leads(touches.last_paid_touch(sessions), _leads(spark, data_dir))


def attributed_leads_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads credited to every session at the visitor's latest paid instant."""
    sessions = _sessions(spark, data_dir)
    return attr.attributed_leads_with_ties(touches.last_paid_touch_with_ties(sessions), _leads(spark, data_dir))


def top_attributed_leads_single_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest leads under one-touch-per-visitor attribution."""
    return attr.top_leads(attributed_leads(spark, data_dir), 10)


def first_paid_touch_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-paid-click alternative: leads credited to the earliest paid session."""
    sessions = _sessions(spark, data_dir)
    return attr.attributed_leads(touches.first_paid_touch(sessions), _leads(spark, data_dir))


def lead_attribution_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each lead is or is not credited by last-paid-click attribution."""
    sessions = _sessions(spark, data_dir)
    return attr.lead_attribution_status(_leads(spark, data_dir), touches.last_paid_touch(sessions))


def linear_attribution_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear multi-touch credit of purchases, totalled per campaign tags."""
    return attr.linear_attribution_by_campaign(_sessions(spark, data_dir), _leads(spark, data_dir))


def time_decay_attribution_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-touch credit of purchases that halves with every week since the visit, per campaign tags."""
    return attr.time_decay_attribution_by_campaign(_sessions(spark, data_dir), _leads(spark, data_dir))


def visitor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's ordered traffic sources with a purchase flag."""
    return attr.visitor_paths(_sessions(spark, data_dir), _leads(spark, data_dir))


def purchase_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited purchases per calendar lag from touch day to lead day."""
    return reports.purchase_lag_histogram(attributed_leads(spark, data_dir))


def purchase_lag_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase-lag histogram with its running total."""
    return reports.purchase_lag_cumulative(purchase_lag_histogram(spark, data_dir))


def purchase_lag_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-to-purchase histogram split by the ad channel of the touch."""
    return reports.purchase_lag_by_channel(attributed_leads(spark, data_dir))


def approx_purchase_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of time to purchase per ad channel."""
    return reports.approx_purchase_lag_quantiles(attributed_leads(spark, data_dir))


def approx_lead_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of credited purchase amounts per channel."""
    return reports.approx_lead_amount_quantiles(attributed_leads(spark, data_dir))


def touch_week_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of last paid touches per touch week and ad channel."""
    sessions = _sessions(spark, data_dir)
    return reports.touch_week_cohorts(touches.last_paid_touch(sessions), _leads(spark, data_dir))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel credit from removal effects in a Markov chain over visitor paths."""
    return markov.markov_channel_attribution(_sessions(spark, data_dir), _leads(spark, data_dir))


def lead_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each credited lead's modelled chance of ending as a purchase.

    Trains on closed leads outside the holdout (lead ids ending in 0 or 1),
    then scores every credited lead: one row per distinct lead_id. The credited
    leads are stored, as training passes over them several times.
    """
    work_dir(spark)
    credited = attributed_leads(spark, data_dir).checkpoint()
    model = propensity.train(credited)
    return propensity.score(model, credited)


def lead_attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows, purchases and amounts per attribution status, for reconciliation."""
    sessions = _sessions(spark, data_dir)
    rows = attr.lead_attribution_status(
        _leads(spark, data_dir), touches.last_paid_touch(sessions), carry=("status_id", "amount")
    )
    return attr.lead_attribution_summary(rows)


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per campaign under last-click, first-click and linear credit."""
    sessions, leads = _sessions(spark, data_dir), _leads(spark, data_dir)
    return attr.attribution_model_comparison(
        attr.attributed_leads(touches.last_paid_touch(sessions), leads),
        attr.attributed_leads(touches.first_paid_touch(sessions), leads),
        attr.linear_attribution_by_campaign(sessions, leads),
    )


def shapley_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel credit by what each channel adds to every mix of channels."""
    return shapley.shapley_channel_attribution(_sessions(spark, data_dir), _leads(spark, data_dir))


def visit_lead_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit with the stage that its visitor's lead was in at that time."""
    changes, _ = crm.split_changes(read_table(spark, data_dir, "lead_changes"))
    return lead_stages.visit_lead_stage(_sessions(spark, data_dir), _leads(spark, data_dir), changes)


def purchase_curve_with_open_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of credited leads that have bought within so many days of the ad visit, open leads counted."""
    changes = read_table(spark, data_dir, "lead_changes")
    valid, _ = crm.split_changes(changes)
    return lead_stages.purchase_curve(attributed_leads(spark, data_dir), _leads(spark, data_dir), changes, valid)


def lead_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long leads stay in each open stage, per ad channel, leads still in it counted."""
    changes = read_table(spark, data_dir, "lead_changes")
    valid, _ = crm.split_changes(changes)
    return lead_stages.stage_durations(attributed_leads(spark, data_dir), _leads(spark, data_dir), changes, valid)
