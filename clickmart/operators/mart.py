"""The daily campaign mart: funnel, spend and revenue per campaign tags and touch day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import ad_channel, is_paid, iso_week, one_feed_cost
from clickmart.operators.attribution import as_utm, credited_totals
from clickmart.operators.spend import UTM

MART_COLUMNS = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "visit_date",
    "visitors_count",
    "total_cost",
    "leads_count",
    "purchases_count",
    "revenue",
)


def _touch_funnel_aggregates() -> list[Column]:
    """Mart sums over touches carrying ``credited_totals``.

    A known visitor's touch counts once per credited lead, or once with
    none; the NULL visitor's touch counts no visitor. Revenue is NULL when no
    credited lead has an amount.
    """
    known = F.col("visitor_id").isNotNull()
    pairs = F.greatest(F.coalesce(F.col("_pairs"), F.lit(0)), F.lit(1))
    return [
        F.sum(F.when(known, pairs).otherwise(F.lit(0))).cast("long").alias("visitors_count"),
        F.sum(F.coalesce(F.col("_leads"), F.lit(0))).cast("long").alias("leads_count"),
        F.sum(F.coalesce(F.col("_purchases"), F.lit(0))).cast("long").alias("purchases_count"),
        F.sum("_revenue").alias("revenue"),
    ]


def with_cost(rows: DataFrame, vk_daily: DataFrame, ya_daily: DataFrame, tags: tuple[str, ...] = UTM) -> DataFrame:
    """Add the one-feed cost of each row's exact tags and visit_date as total_cost.

    Spend is already unique per (tags, day), so joining after the funnel
    aggregation gives the same rows as joining per touch, on far fewer rows.
    Plain equality: NULL tags or days never match. The spend sides are small
    aggregates; adaptive execution broadcasts them only once their measured
    size is below the broadcast threshold.
    """
    vk = vk_daily.select(*[F.col(c).alias(f"_v_{c}") for c in tags], F.col("day_vk").alias("_v_day"), "sum_vk")
    ya = ya_daily.select(*[F.col(c).alias(f"_y_{c}") for c in tags], F.col("day_ya").alias("_y_day"), "sum_ya")

    def on(prefix: str) -> Column:
        cond = F.col("visit_date") == F.col(f"{prefix}day")
        for c in tags:
            cond = cond & (F.col(c) == F.col(f"{prefix}{c}"))
        return cond

    joined = rows.join(vk, on("_v_"), "left").join(ya, on("_y_"), "left")
    return joined.select(*[rows[c] for c in rows.columns], one_feed_cost("sum_vk", "sum_ya").alias("total_cost"))


def attach_cost(funnel: DataFrame, vk_daily: DataFrame, ya_daily: DataFrame, tags: tuple[str, ...] = UTM) -> DataFrame:
    """The mart's columns from its funnel sums and the spend of each key."""
    return with_cost(funnel, vk_daily, ya_daily, tags).select(
        *tags,
        "visit_date",
        "visitors_count",
        "total_cost",
        "leads_count",
        "purchases_count",
        "revenue",
    )


def campaign_daily(touches: DataFrame, leads: DataFrame, vk_daily: DataFrame, ya_daily: DataFrame) -> DataFrame:
    """The central mart under last-paid-click attribution.

    One row per touch tags (as utm_*) and touch date. Each touch pairs with
    each lead credited to it, or once with none. visitors_count counts pairs
    with a known visitor (a visitor with three credited leads counts three
    times), leads_count pairs with a lead, purchases_count those with status
    142, and revenue sums every credited amount whatever its status (NULL
    without leads). total_cost comes from exactly one feed: NULL when both
    feeds or neither report the key. Spend on days without a touch is absent.
    """
    totals = credited_totals(as_utm(touches), leads)
    funnel = totals.groupBy(*UTM, F.to_date("visit_date").alias("visit_date")).agg(*_touch_funnel_aggregates())
    return attach_cost(funnel, vk_daily, ya_daily)


def campaign_daily_by_content(
    ad_touches: DataFrame, leads: DataFrame, vk_ad_daily: DataFrame, ya_ad_daily: DataFrame
) -> DataFrame:
    """The daily mart split further by the ad tag of the touch (utm_content).

    ``ad_touches`` is ``last_paid_ad_touch``: the same touch as the campaign
    mart with its session's content, so summing this mart over utm_content
    gives the campaign mart's funnel. Cost is ad-level spend (per tags,
    utm_content and day) under the same one-feed rule, NULL content never
    matching. Columns: utm_source, utm_medium, utm_campaign, utm_content,
    visit_date, visitors_count, total_cost, leads_count, purchases_count,
    revenue.
    """
    touches = ad_touches.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        F.col("content").alias("utm_content"),
    )
    totals = credited_totals(touches, leads)
    tags = (*UTM, "utm_content")
    funnel = totals.groupBy(*tags, F.to_date("visit_date").alias("visit_date")).agg(*_touch_funnel_aggregates())
    return attach_cost(funnel, vk_ad_daily, ya_ad_daily, tags)


def campaign_daily_lead_keyed(
    instants: DataFrame, tie_rows: DataFrame, leads: DataFrame, vk_daily: DataFrame, ya_daily: DataFrame
) -> DataFrame:
    """Variant mart whose tags come from the attributed-lead side.

    ``instants`` holds each visitor's latest paid instant and ``tie_rows``
    every session at it; each credited lead pairs with each of those sessions.
    A visitor without credited leads keeps one pair with NULL tags, so such
    visitors gather in one all-NULL tag group per day (with NULL cost). Cost
    uses the pair's tags and the touch date under the one-feed rule.

    The pairs are never listed: all sessions of a tie share one instant and so
    the same leads, and a visitor's lead totals times its number of tied
    sessions with some tags are the sums over the pairs.
    """
    ties = tie_rows.groupBy(F.col("visitor_id").alias("_tied_visitor"), *UTM).agg(F.count(F.lit(1)).alias("_ties"))
    credited = F.col("visitor_id").eqNullSafe(F.col("_tied_visitor")) & F.col("_pairs").isNotNull()
    joined = credited_totals(instants, leads).join(ties, credited, "left")
    known = F.col("visitor_id").isNotNull()

    def over_ties(name: str) -> Column:
        return F.sum(F.coalesce(F.col(name) * F.col("_ties"), F.lit(0))).cast("long")

    funnel = joined.groupBy(*UTM, F.to_date("visit_date").alias("visit_date")).agg(
        F.sum(F.when(known, F.coalesce(F.col("_pairs") * F.col("_ties"), F.lit(1))).otherwise(F.lit(0)))
        .cast("long")
        .alias("visitors_count"),
        over_ties("_leads").alias("leads_count"),
        over_ties("_purchases").alias("purchases_count"),
        F.sum(F.col("_revenue") * F.col("_ties")).alias("revenue"),
    )
    return attach_cost(funnel, vk_daily, ya_daily)


def visitor_acquisition_cost(
    sessions: DataFrame, first_touches: DataFrame, leads: DataFrame, vk_daily: DataFrame, ya_daily: DataFrame
) -> DataFrame:
    """What the ads spent to bring each visitor, set against what followed.

    The cost of each campaign-day (the one-feed rule, whether or not a last
    touch falls on it) is split equally over its paid session rows, repeats
    included, and summed per visitor; NULL when none of the visitor's
    campaign-days has a cost. ``first_touches`` is ``first_paid_touch``: the
    leads, purchases and revenue are those credited to it, 0, 0 and NULL
    without any. All NULL visitor ids form one row. Columns: visitor_id,
    paid_visits, ad_cost, leads, purchases, revenue.
    """
    visits = (
        sessions.filter(is_paid("medium"))
        .groupBy(
            "visitor_id",
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
            F.to_date("visit_date").alias("visit_date"),
        )
        .agg(F.count(F.lit(1)).alias("_visits"))
    )
    campaign_days = visits.groupBy(*UTM, "visit_date").agg(F.sum("_visits").alias("_all_visits"))
    shares = with_cost(campaign_days, vk_daily, ya_daily).filter(F.col("total_cost").isNotNull()).select(
        *[F.col(c).alias(f"_c_{c}") for c in (*UTM, "visit_date")],
        (F.col("total_cost") / F.col("_all_visits")).alias("_share"),
    )
    same_day = F.col("visit_date") == F.col("_c_visit_date")
    for c in UTM:
        same_day = same_day & (F.col(c) == F.col(f"_c_{c}"))
    costs = (
        visits.join(shares, same_day, "left")
        .groupBy("visitor_id")
        .agg(F.sum("_visits").alias("paid_visits"), F.sum(F.col("_visits") * F.col("_share")).alias("ad_cost"))
    )
    followed = credited_totals(as_utm(first_touches), leads).select(
        F.col("visitor_id").alias("_lead_visitor"), "_pairs", "_purchase_rows", "_revenue"
    )
    return costs.join(followed, F.col("visitor_id") == F.col("_lead_visitor"), "left").select(
        "visitor_id",
        "paid_visits",
        "ad_cost",
        F.coalesce("_pairs", F.lit(0)).cast("long").alias("leads"),
        F.coalesce("_purchase_rows", F.lit(0)).cast("long").alias("purchases"),
        F.col("_revenue").alias("revenue"),
    )


def acquisition_cost_by_week(first_touches: DataFrame, visitor_costs: DataFrame) -> DataFrame:
    """What new visitors cost per week of their first paid visit and its ad channel, and what they brought.

    ``visitor_costs`` is ``visitor_acquisition_cost``; all that was spent on a
    visitor or earned from it counts in the week of the first visit. Columns:
    week_no, channel, new_visitors, ad_cost, cost_per_visitor, revenue.
    """
    first = first_touches.select(
        F.col("visitor_id").alias("_new"), iso_week("visit_date").alias("week_no"), ad_channel("source").alias("channel")
    )
    return (
        first.join(visitor_costs, F.col("_new") == F.col("visitor_id"), "left")
        .groupBy("week_no", "channel")
        .agg(F.count("*").alias("new_visitors"), F.sum("ad_cost").alias("ad_cost"), F.sum("revenue").alias("revenue"))
        .select("week_no", "channel", "new_visitors", "ad_cost", (F.col("ad_cost") / F.col("new_visitors")).alias("cost_per_visitor"), "revenue")
    )


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The campaign-days whose leads, purchases or revenue differ between two marts of the same touches.

    NULL equals NULL and differs from 0. Columns: the mart's keys, then
    leads_, purchases_ and revenue_ with the suffixes before and after.
    """
    measures = {"leads": "leads_count", "purchases": "purchases_count", "revenue": "revenue"}
    keys = (*UTM, "visit_date")
    old = before.select(*keys, *[F.col(c).alias(f"{m}_before") for m, c in measures.items()])
    new = after.select(*[F.col(k).alias(f"_n_{k}") for k in keys], *[F.col(c).alias(f"{m}_after") for m, c in measures.items()])
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_n_{k}"))
    changed = F.lit(False)
    for m in measures:
        changed = changed | ~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    pairs = [f"{m}_{side}" for m in measures for side in ("before", "after")]
    return old.join(new, same_key, "inner").filter(changed).select(*keys, *pairs)


def top_campaign_days(mart: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best mart rows by revenue, in the saved campaign-day layout.

    Order: revenue descending NULLs last, then visit_date, visitors_count,
    utm_source, utm_medium, utm_campaign ascending NULLs last.
    """
    order = [F.col("revenue").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("visit_date", "visitors_count", "utm_source", "utm_medium", "utm_campaign")
    ]
    return (
        mart.orderBy(*order)
        .limit(k)
        .select(
            "visit_date",
            "visitors_count",
            *UTM,
            "total_cost",
            "leads_count",
            "purchases_count",
            "revenue",
        )
    )


def top_campaign_days_lead_keyed(mart: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best rows of the lead-keyed mart by revenue.

    Order: revenue descending NULLs last, then utm_campaign, visit_date,
    utm_source, utm_medium, visitors_count, total_cost, leads_count,
    purchases_count ascending NULLs last.
    """
    order = [F.col("revenue").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in (
            "utm_campaign",
            "visit_date",
            "utm_source",
            "utm_medium",
            "visitors_count",
            "total_cost",
            "leads_count",
            "purchases_count",
        )
    ]
    return mart.orderBy(*order).limit(k).select(*MART_COLUMNS)
