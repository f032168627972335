"""Dashboard reports over the daily campaign mart and the attributed leads.

The mart has one row per campaign tags and day, so these reports aggregate
an already small table; only the purchase-lag reports read attributed leads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import PURCHASE_STATUS, ad_channel, calendar_lag, campaign_label, iso_week, rounded_ratio
from clickmart.operators.attribution import as_utm, credited_totals
from clickmart.operators.traffic import running_totals


def _channel_sums(mart: DataFrame, sums: dict[str, str]) -> DataFrame:
    return mart.groupBy(ad_channel("utm_source").alias("source")).agg(
        *[F.sum(src).alias(new) for new, src in sums.items()]
    )


def funnel_by_channel(mart: DataFrame) -> DataFrame:
    """Paid visitors, leads and purchases per ad channel: source, vis_count, sum_leads, sum_purch."""
    return _channel_sums(
        mart, {"vis_count": "visitors_count", "sum_leads": "leads_count", "sum_purch": "purchases_count"}
    )


def leads_by_channel(mart: DataFrame) -> DataFrame:
    """Credited leads per ad channel: source, sum_leads."""
    return _channel_sums(mart, {"sum_leads": "leads_count"})


def purchases_by_channel(mart: DataFrame) -> DataFrame:
    """Credited purchases per ad channel: source, sum_purch."""
    return _channel_sums(mart, {"sum_purch": "purchases_count"})


def revenue_by_channel(mart: DataFrame) -> DataFrame:
    """Credited revenue per ad channel, reported as profit with nothing subtracted."""
    return _channel_sums(mart, {"profit": "revenue"})


def cumulative_spend(mart: DataFrame) -> DataFrame:
    """Daily and running VK and Yandex cost over the mart's touch days.

    A day without cost of a source counts 0; the NULL day sorts last.
    Columns: visit_date, daily_cost_vk, daily_cost_ya, acc_cost_vk, acc_cost_ya.
    """

    def daily_cost(source: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("utm_source") == source, F.col("total_cost"))), F.lit(0).cast("long"))

    daily = mart.groupBy("visit_date").agg(
        daily_cost("vk").alias("daily_cost_vk"), daily_cost("yandex").alias("daily_cost_ya")
    )
    return running_totals(
        daily, "visit_date", {"acc_cost_vk": "daily_cost_vk", "acc_cost_ya": "daily_cost_ya"}
    ).orderBy(F.col("visit_date").asc_nulls_last())


def campaign_spend(mart: DataFrame, source: str, total_name: str) -> DataFrame:
    """Cost of one source per medium and campaign over mart days with positive cost."""
    kept = mart.filter(
        (F.col("utm_source") == source) & F.col("total_cost").isNotNull() & (F.col("total_cost") > 0)
    )
    return (
        kept.groupBy("utm_medium", "utm_campaign")
        .agg(F.sum("total_cost").alias(total_name))
        .orderBy(F.col("utm_medium").asc_nulls_last(), F.col("utm_campaign").asc_nulls_last())
    )


def campaign_spend_vk(mart: DataFrame) -> DataFrame:
    return campaign_spend(mart, "vk", "spent_on_vk")


def campaign_spend_yandex(mart: DataFrame) -> DataFrame:
    return campaign_spend(mart, "yandex", "spent_on_ya")


def spend_by_source(mart: DataFrame) -> DataFrame:
    """Total mart cost for 'vk' and for 'yandex'; no row for an absent source."""
    return (
        mart.filter(F.col("utm_source").isin("vk", "yandex"))
        .groupBy("utm_source")
        .agg(F.sum("total_cost").alias("sum_daily_spent"))
    )


def campaign_roi(mart: DataFrame) -> DataFrame:
    """Unit costs and ROI per 'source/medium/campaign' label.

    Only campaign-days with revenue > 0 and a known cost count, and triples
    that spell the same label merge. ROI divides by the cost of days with
    positive cost; ratios are exact, rounded half away from zero to 2 places,
    NULL on a zero divisor. Ordered by roi descending NULLs last.
    """
    kept = mart.filter((F.col("revenue") > 0) & F.col("total_cost").isNotNull())
    agg = kept.groupBy(campaign_label().alias("utm_source__utm_medium__utm_campaign")).agg(
        F.sum("total_cost").alias("total_cost"),
        F.sum("revenue").alias("revenue"),
        F.sum("visitors_count").alias("_v"),
        F.sum("leads_count").alias("_l"),
        F.sum("purchases_count").alias("_p"),
        F.sum(F.when(F.col("total_cost") > 0, F.col("total_cost"))).alias("_positive_cost"),
    )
    return agg.select(
        "utm_source__utm_medium__utm_campaign",
        "total_cost",
        "revenue",
        rounded_ratio("total_cost", "_v", 2).alias("cpu"),
        rounded_ratio("total_cost", "_l", 2).alias("cpl"),
        rounded_ratio("total_cost", "_p", 2).alias("cppu"),
        rounded_ratio((F.col("revenue") - F.col("total_cost")) * 100, "_positive_cost", 2).alias("roi"),
    ).orderBy(F.col("roi").desc_nulls_last(), F.col("utm_source__utm_medium__utm_campaign").asc_nulls_last())


def _unit_costs(cost: str, visitors: str, leads: str, purchases: str, revenue: str) -> list[Column]:
    return [
        rounded_ratio(cost, visitors, 2).alias("cpu"),
        rounded_ratio(cost, leads, 2).alias("cpl"),
        rounded_ratio(cost, purchases, 2).alias("cppu"),
        rounded_ratio((F.col(revenue) - F.col(cost)) * 100, cost, 2).alias("roi"),
    ]


def _funnel_sums() -> list[Column]:
    return [
        F.sum("visitors_count").alias("visitors"),
        F.sum("leads_count").alias("leads"),
        F.sum("purchases_count").alias("purchases"),
        F.sum("total_cost").alias("cost"),
        F.sum("revenue").alias("revenue"),
    ]


def channel_daily_unit_costs(mart: DataFrame) -> DataFrame:
    """Per ad channel and touch day: funnel, cost, revenue, unit costs and ROI."""
    agg = mart.groupBy(ad_channel("utm_source").alias("channel"), "visit_date").agg(*_funnel_sums())
    return agg.select(
        "channel",
        "visit_date",
        "visitors",
        "leads",
        "purchases",
        "cost",
        "revenue",
        *_unit_costs("cost", "visitors", "leads", "purchases", "revenue"),
    )


def campaign_summary(mart: DataFrame) -> DataFrame:
    """Whole-period totals per tag triple: active days, funnel, cost, revenue and ROI.

    Unlike ``campaign_roi`` no campaign-day is filtered out.
    """
    agg = mart.groupBy("utm_source", "utm_medium", "utm_campaign").agg(
        F.count(F.lit(1)).alias("days"), *_funnel_sums()
    )
    roi = rounded_ratio((F.col("revenue") - F.col("cost")) * 100, "cost", 2).alias("roi")
    return agg.select(
        "utm_source", "utm_medium", "utm_campaign", "days", "visitors", "leads", "purchases", "cost", "revenue", roi
    )


def weekly_channel_funnel(mart: DataFrame) -> DataFrame:
    """Weekly funnel, cost and revenue per ad channel, rolled up from the mart."""
    return mart.groupBy(iso_week("visit_date").alias("week_no"), ad_channel("utm_source").alias("channel")).agg(
        *_funnel_sums()
    )


def purchase_lags(attributed: DataFrame) -> DataFrame:
    """Credited purchases with their calendar lag from touch day to lead day."""
    return attributed.filter(F.col("status_id") == PURCHASE_STATUS).withColumn(
        "lag", calendar_lag(F.to_date("visit_date"), F.to_date("created_at"))
    )


def purchase_lag_histogram(attributed: DataFrame) -> DataFrame:
    """Credited purchases per calendar lag: purchaser_age, age_count (ordered by lag)."""
    return (
        purchase_lags(attributed)
        .groupBy(F.col("lag").alias("purchaser_age"))
        .agg(F.count(F.lit(1)).alias("age_count"))
        .orderBy(F.col("purchaser_age").asc_nulls_last())
    )


def purchase_lag_cumulative(histogram: DataFrame) -> DataFrame:
    """The lag histogram with its running total, the time-to-purchase chart."""
    renamed = histogram.select(
        F.col("purchaser_age").alias("lead_buyer_period"), F.col("age_count").alias("orders_quantity")
    )
    return running_totals(renamed, "lead_buyer_period", {"sum_orders_quantity": "orders_quantity"}).orderBy(F.col("lead_buyer_period").asc_nulls_last())


def purchase_lag_by_channel(attributed: DataFrame) -> DataFrame:
    """Credited purchases per ad channel of the touch and calendar lag."""
    return (
        purchase_lags(attributed)
        .groupBy(ad_channel("utm_source").alias("channel"), "lag")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


def approx_purchase_lag_quantiles(attributed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile lag per ad channel.

    Greenwald-Khanna summaries merge across partitions with rank error about
    1/accuracy, and each answer is one of the observed lags.
    """
    lags = purchase_lags(attributed)
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (
        lags.groupBy(ad_channel("utm_source").alias("channel"))
        .agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
        .select("channel", "purchases", F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p90"))
    )


def approx_lead_amount_quantiles(attributed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of credited purchase amounts per channel."""
    amounts = attributed.filter((F.col("status_id") == PURCHASE_STATUS) & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        amounts.groupBy(ad_channel("utm_source").alias("channel"))
        .agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
        .select(
            "channel",
            "purchases",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(("amount_p25", "amount_p50", "amount_p75", "amount_p90"))],
        )
    )


def touch_week_cohorts(touches: DataFrame, leads: DataFrame) -> DataFrame:
    """Conversion of last paid touches per touch week and ad channel.

    Each touch (known visitor) carries its own credited lead and purchase
    counts (``credited_totals``, summed per visitor before meeting the
    touch), then cohorts sum those. conversion_pct is the share of touches
    with at least one credited lead, exact and rounded to 2 places.
    """
    known = touches.filter(F.col("visitor_id").isNotNull())
    per_touch = credited_totals(as_utm(known), leads)
    cohorts = per_touch.groupBy(
        iso_week("visit_date").alias("week_no"), ad_channel("utm_source").alias("channel")
    ).agg(
        F.count(F.lit(1)).alias("touches"),
        F.count(F.when(F.col("_pairs") > 0, F.lit(1))).alias("converted"),
        F.sum(F.coalesce(F.col("_pairs"), F.lit(0))).cast("long").alias("leads"),
        F.sum(F.coalesce(F.col("_purchase_rows"), F.lit(0))).cast("long").alias("purchases"),
    )
    return cohorts.withColumn("conversion_pct", rounded_ratio(F.col("converted") * 100, "touches", 2))


def totals_by_tag_level(mart: DataFrame) -> DataFrame:
    """Whole-period totals at every level of campaign tags, from each full set of tags up to the grand total.

    by_source, by_medium and by_campaign tell which tags a row is split by. So a
    NULL tag beside true is a missing tag, and beside false a subtotal. The mart
    is summed over its days first, so only one row per set of tags is copied to
    the eight levels. An empty mart gives no rows.
    """
    measures = {"visitors": "visitors_count", "cost": "total_cost", "leads": "leads_count", "purchases": "purchases_count", "revenue": "revenue"}
    tags = {"by_source": "utm_source", "by_medium": "utm_medium", "by_campaign": "utm_campaign"}
    whole_period = mart.groupBy(*tags.values()).agg(*[F.sum(column).alias(name) for name, column in measures.items()])
    totals = whole_period.cube(*tags.values()).agg(
        *[(F.grouping(tag) == 0).alias(name) for name, tag in tags.items()], *[F.sum(name).alias(name) for name in measures]
    )
    return totals.select(*tags, *tags.values(), *measures)
