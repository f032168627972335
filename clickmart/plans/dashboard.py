"""Campaign mart, spend and dashboard jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import attribution as attr
from clickmart.operators import crm, kpis, mart, quality, reports, spend, touches, traffic
from clickmart.plans.dashboard_views_sql import DASHBOARD_VIEWS_SQL
from clickmart.session import work_dir
from clickmart.sources import (
    MarketingInputs,
    fresh_output_dir,
    publish_sql_views,
    publish_view,
    read_inputs,
    read_table,
    store_table,
    table_path,
    write_csv,
)


def build_mart(inputs: MarketingInputs) -> DataFrame:
    """The daily campaign mart from the four inputs."""
    return mart.campaign_daily(
        touches.last_paid_touch(inputs.sessions),
        inputs.leads,
        spend.daily_spend_vk(inputs.vk_ads),
        spend.daily_spend_yandex(inputs.ya_ads),
    )


def build_lead_keyed_mart(inputs: MarketingInputs) -> DataFrame:
    """The mart variant whose tags come from the tied attributed-lead side."""
    return mart.campaign_daily_lead_keyed(
        touches.last_paid_instant(inputs.sessions),
        touches.last_paid_touch_with_ties(inputs.sessions),
        inputs.leads,
        spend.daily_spend_vk(inputs.vk_ads),
        spend.daily_spend_yandex(inputs.ya_ads),
    )


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_mart(read_inputs(spark, data_dir))


def campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel, spend and revenue per campaign tags and touch day."""
    return _mart(spark, data_dir)


def campaign_daily_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily campaign mart split by ad tag (utm_content), with ad-level spend."""
    inputs = read_inputs(spark, data_dir)
    return mart.campaign_daily_by_content(
        touches.last_paid_ad_touch(inputs.sessions),
        inputs.leads,
        spend.daily_ad_spend_vk(inputs.vk_ads),
        spend.daily_ad_spend_yandex(inputs.ya_ads),
    )


def campaign_daily_lead_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead-keyed variant of the daily campaign mart."""
    return build_lead_keyed_mart(read_inputs(spark, data_dir))


def daily_spend_vk(spark: SparkSession, data_dir: str) -> DataFrame:
    """VK spend per campaign tags and day."""
    return spend.daily_spend_vk(read_inputs(spark, data_dir).vk_ads)


def daily_spend_yandex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yandex feed spend per campaign tags and day."""
    return spend.daily_spend_yandex(read_inputs(spark, data_dir).ya_ads)


def daily_spend_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds' spend per tags and day side by side, NULL where a feed lacks the key."""
    inputs = read_inputs(spark, data_dir)
    return spend.spend_side_by_side(spend.daily_spend_vk(inputs.vk_ads), spend.daily_spend_yandex(inputs.ya_ads))


def spend_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign-days with spend in both feeds."""
    inputs = read_inputs(spark, data_dir)
    return spend.spend_feed_conflicts(spend.daily_spend_vk(inputs.vk_ads), spend.daily_spend_yandex(inputs.ya_ads))


def spend_without_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed campaign-days that no last paid touch matches."""
    inputs = read_inputs(spark, data_dir)
    return spend.spend_without_touch(
        spend.daily_spend_vk(inputs.vk_ads),
        spend.daily_spend_yandex(inputs.ya_ads),
        touches.last_paid_touch(inputs.sessions),
    )


def visitor_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the ads spent to bring each visitor, against the leads and revenue that followed."""
    inputs = read_inputs(spark, data_dir)
    return mart.visitor_acquisition_cost(
        inputs.sessions,
        touches.first_paid_touch(inputs.sessions),
        inputs.leads,
        spend.daily_spend_vk(inputs.vk_ads),
        spend.daily_spend_yandex(inputs.ya_ads),
    )


def visitor_acquisition_cost_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """What new visitors cost per week and ad channel of their first paid visit, next to the revenue that followed."""
    first = touches.first_paid_touch(read_table(spark, data_dir, "sessions"))
    return mart.acquisition_cost_by_week(first, visitor_acquisition_cost(spark, data_dir))


def clean_marketing_inputs(spark: SparkSession, data_dir: str, output_dir: str) -> MarketingInputs:
    """Clean the mart's four inputs and store them as tables under ``output_dir``.

    Lost session tags are restored from the landing pages, then tags are spelled
    one way and repeated rows removed. Leads are at their current state in the
    CRM; invalid lead changes go to ``<output_dir>/quarantine`` with their reason.
    """
    folder = output_dir.rstrip("/")
    inputs = read_inputs(spark, data_dir)
    sessions = quality.restore_session_tags(inputs.sessions).drop("tags_restored")
    valid, invalid = crm.split_changes(read_table(spark, data_dir, "lead_changes"))
    invalid.write.mode("overwrite").parquet(f"{folder}/quarantine")
    cleaned = {
        "sessions": quality.with_plain_tags(sessions, "source", "medium", "campaign"),
        "leads": crm.merge_changes(inputs.leads, valid),
        "vk_ads": quality.with_plain_tags(inputs.vk_ads, *spend.UTM),
        "ya_ads": quality.with_plain_tags(inputs.ya_ads, *spend.UTM),
    }
    for name, rows in cleaned.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
    return MarketingInputs(**{name: spark.read.schema(rows.schema).parquet(f"{folder}/{name}") for name, rows in cleaned.items()})


def clean_campaign_daily(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the daily campaign mart from cleaned inputs and store it as ``<output_dir>/campaign_daily``."""
    folder = (output_dir or fresh_output_dir(spark, "clean_mart")).rstrip("/")
    build_mart(clean_marketing_inputs(spark, data_dir, folder)).write.mode("overwrite").parquet(f"{folder}/campaign_daily")
    return spark.read.parquet(f"{folder}/campaign_daily")


def restate_campaign_daily(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Restate the mart from the CRM's current lead states and report the campaign-days that changed.

    The touches do not depend on leads, so they are computed and stored once
    for both marts. The whole restated mart is stored in
    ``<output_dir>/campaign_daily``.
    """
    folder = (output_dir or fresh_output_dir(spark, "restated_mart")).rstrip("/")
    inputs = read_inputs(spark, data_dir)
    touches.last_paid_touch(inputs.sessions).write.mode("overwrite").parquet(f"{folder}/last_paid_touch")
    touch = spark.read.parquet(f"{folder}/last_paid_touch")
    vk, ya = spend.daily_spend_vk(inputs.vk_ads), spend.daily_spend_yandex(inputs.ya_ads)
    changes, _ = crm.split_changes(read_table(spark, data_dir, "lead_changes"))
    current = crm.merge_changes(inputs.leads, changes)
    mart.campaign_daily(touch, current, vk, ya).write.mode("overwrite").parquet(f"{folder}/campaign_daily")
    restated = spark.read.parquet(f"{folder}/campaign_daily")
    return mart.restated_days(mart.campaign_daily(touch, inputs.leads, vk, ya), restated)


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_by_channel(_mart(spark, data_dir))


def leads_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leads_by_channel(_mart(spark, data_dir))


def purchases_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchases_by_channel(_mart(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_channel(_mart(spark, data_dir))


def cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_spend(_mart(spark, data_dir))


def campaign_spend_vk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_spend_vk(_mart(spark, data_dir))


def campaign_spend_yandex(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_spend_yandex(_mart(spark, data_dir))


def spend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_by_source(_mart(spark, data_dir))


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_roi(_mart(spark, data_dir))


def channel_daily_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_daily_unit_costs(_mart(spark, data_dir))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_summary(_mart(spark, data_dir))


def weekly_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_channel_funnel(_mart(spark, data_dir))


def top_campaign_days_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 best campaign-days by revenue, without writing the export."""
    return mart.top_campaign_days(_mart(spark, data_dir), 15)


def kpi_summary(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The 18 KPIs, stored as table gr_4_1 (dropped and recreated) and read back."""
    inputs = read_inputs(spark, data_dir)
    rows = kpis.kpi_summary(build_mart(inputs), inputs.sessions)
    return store_table(spark, rows, "gr_4_1", location or fresh_output_dir(spark, "gr_4_1"))


def top_campaign_days(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The 15 best campaign-days, exported in order as one CSV file.

    The 15 rows are checkpointed first so the export and the returned rows
    come from one computation.
    """
    top = mart.top_campaign_days(_mart(spark, data_dir), 15)
    path = csv_path or fresh_output_dir(spark, "top_campaign_days") + ".csv"
    work_dir(spark)
    top = top.checkpoint(eager=True)
    write_csv(top, path)
    return top


def top_campaign_days_lead_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 lead-keyed campaign-days, computed from freshly published views.

    Publishes paid_visits (latest paid instant per visitor), step_2 (leads
    credited to tied sessions), vk_date_spent and ya_date_spent, replacing
    earlier views of those names, so a rerun succeeds with the same rows.
    """
    inputs = read_inputs(spark, data_dir)
    paid_visits = publish_view(touches.last_paid_instant(inputs.sessions), "paid_visits")
    tie_rows = touches.last_paid_touch_with_ties(inputs.sessions)
    publish_view(attr.attributed_leads_with_ties(tie_rows, inputs.leads), "step_2")
    vk = publish_view(spend.daily_spend_vk(inputs.vk_ads), "vk_date_spent")
    ya = publish_view(spend.daily_spend_yandex(inputs.ya_ads), "ya_date_spent")
    keyed = mart.campaign_daily_lead_keyed(paid_visits, tie_rows, inputs.leads, vk, ya)
    return mart.top_campaign_days_lead_keyed(keyed, 15)


def top_attributed_leads(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The ten largest leads credited to every session at the latest paid instant.

    Exported in order as one CSV file with a header, NULL as an empty field
    and times to milliseconds; the returned rows are the exported ones.
    """
    inputs = read_inputs(spark, data_dir, verify=True)
    best = attr.best_leads_per_visitor(touches.last_paid_instant(inputs.sessions), inputs.leads, 10)
    top = attr.top_leads(attr.attributed_leads_with_ties(touches.last_paid_touch_with_ties(inputs.sessions), best), 10)
    path = csv_path or fresh_output_dir(spark, "top_attributed_leads") + ".csv"
    work_dir(spark)
    top = top.checkpoint(eager=True)
    write_csv(top, path)
    return top


# Chart reports rebuilt by a dashboard refresh, by name.
CHART_REPORTS = (
    "visits_per_source",
    "funnel_by_channel",
    "weekly_paid_visits",
    "daily_paid_visits",
    "daily_visits_wide",
    "cumulative_visits",
    "leads_by_channel",
    "purchases_by_channel",
    "cumulative_spend",
    "campaign_spend_vk",
    "campaign_spend_yandex",
    "spend_by_source",
    "revenue_by_channel",
    "campaign_roi",
    "purchase_lag_histogram",
    "purchase_lag_cumulative",
)


def publish_dashboard_views(spark: SparkSession, data_dir: str) -> None:
    """Publish the pipeline and chart views over a data folder; every query of them reads the inputs anew."""
    tables = {name: table_path(data_dir, name) for name in ("sessions", "leads", "vk_ads", "ya_ads")}
    publish_sql_views(spark, DASHBOARD_VIEWS_SQL, tables)


def refresh_dashboard(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Rebuild the whole dashboard.

    1. Publish the pipeline and chart views, replacing earlier views of the same
       names; later queries of a view see new input rows.
    2. Snapshot the mart once as Parquet under ``output_dir``; every chart
       report reads that snapshot instead of recomputing attribution, and the
       written table cuts the lineage, so a lost executor recomputes nothing
       upstream of it. The session log is likewise rolled up once per day,
       source and paid/organic flag, and every traffic chart and the visit
       KPI are summed from that stored rollup.
    3. Write each chart report and store the KPI table gr_4_1 (dropped and
       recreated), read back from storage.

    Returns the stored reports by name, plus 'campaign_daily' and 'kpi_summary'.
    """
    publish_dashboard_views(spark, data_dir)
    inputs = read_inputs(spark, data_dir)
    sessions, touch = inputs.sessions, touches.last_paid_touch(inputs.sessions)
    vk, ya = spend.daily_spend_vk(inputs.vk_ads), spend.daily_spend_yandex(inputs.ya_ads)

    base = output_dir.rstrip("/")
    # The mart and the lag reports below share one stored computation of the touches.
    touch.write.mode("overwrite").parquet(f"{base}/last_paid_touch")
    stored_touch = spark.read.parquet(f"{base}/last_paid_touch")
    mart.campaign_daily(stored_touch, inputs.leads, vk, ya).write.mode("overwrite").parquet(f"{base}/campaign_daily")
    snapshot = spark.read.parquet(f"{base}/campaign_daily")
    # One scan of the session log feeds every traffic chart and the visit KPI.
    traffic.session_rollup(sessions).write.mode("overwrite").parquet(f"{base}/session_rollup")
    rollup = spark.read.parquet(f"{base}/session_rollup")
    wide_rows = traffic.rollup_daily_visits_wide(rollup)
    # The cumulative report sums the stored histogram instead of crediting all leads again.
    credited = attr.attributed_leads(stored_touch, inputs.leads)
    reports.purchase_lag_histogram(credited).write.mode("overwrite").parquet(f"{base}/purchase_lags")
    lag_hist = spark.read.parquet(f"{base}/purchase_lags")
    built = {
        "visits_per_source": traffic.rollup_visits_per_source(rollup),
        "funnel_by_channel": reports.funnel_by_channel(snapshot),
        "weekly_paid_visits": traffic.rollup_paid_visits_by_period(rollup, "week"),
        "daily_paid_visits": traffic.rollup_paid_visits_by_period(rollup, "day"),
        "daily_visits_wide": wide_rows,
        "cumulative_visits": traffic.cumulative_visits(wide_rows),
        "leads_by_channel": reports.leads_by_channel(snapshot),
        "purchases_by_channel": reports.purchases_by_channel(snapshot),
        "cumulative_spend": reports.cumulative_spend(snapshot),
        "campaign_spend_vk": reports.campaign_spend_vk(snapshot),
        "campaign_spend_yandex": reports.campaign_spend_yandex(snapshot),
        "spend_by_source": reports.spend_by_source(snapshot),
        "revenue_by_channel": reports.revenue_by_channel(snapshot),
        "campaign_roi": reports.campaign_roi(snapshot),
        "purchase_lag_histogram": lag_hist,
        "purchase_lag_cumulative": reports.purchase_lag_cumulative(lag_hist),
    }
    stored: dict[str, DataFrame] = {"campaign_daily": snapshot}
    for name in CHART_REPORTS:
        built[name].write.mode("overwrite").parquet(f"{base}/reports/{name}")
        stored[name] = spark.read.parquet(f"{base}/reports/{name}")
    kpi = kpis.kpi_rows(kpis.kpi_totals_from(snapshot, traffic.rollup_visit_count(rollup)))
    stored["kpi_summary"] = store_table(spark, kpi, "gr_4_1", f"{base}/gr_4_1")
    return stored


def dashboard_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refresh the dashboard for a data folder and return the mart rows."""
    folder = output_dir or fresh_output_dir(spark, "dashboard")
    return refresh_dashboard(spark, data_dir, folder)["campaign_daily"]
