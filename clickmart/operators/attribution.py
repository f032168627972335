"""Crediting leads to paid touches.

A lead is credited to the visitor's touch when it was created at or after
the touch. The touch is chosen over the visitor's whole history before leads
are looked at, so a lead that precedes the last paid visit is dropped rather
than credited to an earlier visit (this is not an as-of join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import PURCHASE_STATUS, is_paid
from clickmart.session import work_dir

LEAD_COLUMNS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")
ATTRIBUTED_COLUMNS = (
    "visitor_id",
    "visit_date",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    *LEAD_COLUMNS,
)

_EVENT_ORDER = ["at", "_kind", "source", "medium", "campaign"]


def as_utm(touches: DataFrame) -> DataFrame:
    """Rename a touch's source, medium, campaign to utm_source, utm_medium, utm_campaign."""
    return touches.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def _lead_side(leads: DataFrame) -> DataFrame:
    return leads.select(F.col("visitor_id").alias("_lead_visitor"), *LEAD_COLUMNS)


def credit_leads(utm_touches: DataFrame, leads: DataFrame) -> DataFrame:
    """Pair each touch row with each lead of its visitor created at or after it.

    ``utm_touches`` has visitor_id, visit_date and the utm_* tags. NULL keys
    or times never match. Leads without a visitor are dropped first and the rest
    matched NULL-safely: the join then shuffles both sides itself instead of
    reusing the partitioning of the touches' aggregation, and only such a join
    lets adaptive execution split a visitor with a third of all leads.
    """
    lead_side = _lead_side(leads).filter(F.col("_lead_visitor").isNotNull())
    cond = F.col("visitor_id").eqNullSafe(F.col("_lead_visitor")) & (F.col("visit_date") <= F.col("created_at"))
    return utm_touches.join(lead_side, cond, "inner").select(*ATTRIBUTED_COLUMNS)


def credited_totals(utm_touches: DataFrame, leads: DataFrame) -> DataFrame:
    """Each touch row with the totals of the leads credited to it.

    ``utm_touches`` has one touch time per visitor (visitor_id, visit_date and
    any other columns, all kept). Added columns, NULL when nothing is
    credited: _pairs (credited lead rows), _leads (those with a lead_id),
    _purchases (those with a lead_id and status 142), _purchase_rows (rows
    with status 142), _revenue (sum of their amounts) and _revenue_values
    (amounts present).

    The (touch, lead) pairs come from an inner join, whose skewed side
    adaptive execution can split, and are summed per visitor with a
    map-side-combined aggregation before they meet the touches again, one
    row per visitor on each side; a visitor with a third of all leads never
    lands whole in one task. NULL keys are dropped on the lead side and
    touches are matched NULL-safely, so both uses of the touches share one
    exchange.
    """
    lead_side = leads.filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("visitor_id").alias("_lead_visitor"), F.col("created_at").alias("_at"), "lead_id", "status_id", "amount"
    )
    touch_keys = utm_touches.select("visitor_id", "visit_date")
    cond = F.col("visitor_id").eqNullSafe(F.col("_lead_visitor")) & (F.col("visit_date") <= F.col("_at"))
    per_visitor = (
        touch_keys.join(lead_side, cond, "inner")
        .groupBy(F.col("visitor_id").alias("_credited_visitor"))
        .agg(
            F.count(F.lit(1)).alias("_pairs"),
            F.count("lead_id").alias("_leads"),
            F.count(F.when(F.col("status_id") == PURCHASE_STATUS, F.col("lead_id"))).alias("_purchases"),
            F.count(F.when(F.col("status_id") == PURCHASE_STATUS, F.lit(1))).alias("_purchase_rows"),
            F.sum("amount").alias("_revenue"),
            F.count("amount").alias("_revenue_values"),
        )
    )
    # NULL-safe here too: an ordinary equality would let the optimizer push a
    # NOT NULL filter through both aggregations into one use of the touches.
    # The totals hold no NULL visitor, so the result is the same.
    joined = utm_touches.join(per_visitor, F.col("visitor_id").eqNullSafe(F.col("_credited_visitor")), "left")
    return joined.drop("_credited_visitor")


def attributed_leads(touches: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads credited to each visitor's one last paid touch.

    One row per (touch, lead) with equal visitor and visit_date <= created_at;
    repeated lead rows repeat. Columns: visitor_id, visit_date, utm_source,
    utm_medium, utm_campaign, lead_id, created_at, amount, closing_reason,
    status_id.
    """
    return credit_leads(as_utm(touches), leads)


def attributed_leads_with_ties(tie_rows: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads credited to every session at the visitor's latest paid instant.

    ``tie_rows`` is the output of ``last_paid_touch_with_ties``; a lead repeats
    once per tied session.
    """
    return credit_leads(tie_rows, leads)


def best_leads_per_visitor(instants: DataFrame, leads: DataFrame, k: int = 10) -> DataFrame:
    """Each visitor's ``k`` largest leads among those created at or after its latest paid instant.

    Every lead meets the same tied sessions, so the ``k`` largest credited
    leads over all ties come from these rows alone. The ranking keeps ``k``
    rows a visitor in each task before the shuffle.
    """
    keyed = leads.select("visitor_id", *LEAD_COLUMNS).filter(F.col("visitor_id").isNotNull())
    latest = instants.select(F.col("visitor_id").alias("_v"), F.col("visit_date").alias("_at"))
    credited = keyed.join(
        latest, F.col("visitor_id").eqNullSafe(F.col("_v")) & (F.col("_at") <= F.col("created_at")), "inner"
    ).drop("_v", "_at")
    largest_first = Window.partitionBy("visitor_id").orderBy(
        F.desc_nulls_last("amount"),
        *[F.asc_nulls_last(c) for c in ("lead_id", "created_at", "closing_reason", "status_id")],
    )
    return credited.withColumn("_rank", F.row_number().over(largest_first)).filter(F.col("_rank") <= k).drop("_rank")


def top_leads(attributed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest attributed leads by amount, with a total tie order.

    Order: amount descending NULLs last, then visit_date, utm_source,
    utm_medium, utm_campaign, visitor_id, lead_id, created_at,
    closing_reason, status_id ascending NULLs last. Spark plans this as a
    per-partition top-k and one small merge.
    """
    order = [F.col("amount").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in (
            "visit_date",
            "utm_source",
            "utm_medium",
            "utm_campaign",
            "visitor_id",
            "lead_id",
            "created_at",
            "closing_reason",
            "status_id",
        )
    ]
    return attributed.orderBy(*order).limit(k)


def lead_attribution_status(leads: DataFrame, touches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Why each lead row is or is not credited, for reconciling lead totals.

    Status: 'missing_key' (no visitor or creation time, or an undated touch),
    'no_paid_touch', 'attributed' or 'before_touch'. The 'attributed' count
    equals the row count of ``attributed_leads``. ``carry`` names extra lead
    columns to keep.
    """
    touch_side = touches.filter(F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("_touch_visitor"),
        F.col("visit_date").alias("_touch_date"),
        F.lit(True).alias("_has_touch"),
    )
    rows = leads.select("visitor_id", "lead_id", "created_at", *carry)
    # Leads without a visitor can match no touch; they skip the shuffle
    # instead of all hashing to one join task.
    unkeyed = rows.filter(F.col("visitor_id").isNull()).select(
        "visitor_id", "lead_id", "created_at", F.lit("missing_key").alias("status"), *carry
    )
    joined = rows.filter(F.col("visitor_id").isNotNull()).join(
        touch_side, F.col("visitor_id").eqNullSafe(F.col("_touch_visitor")), "left"  # splits a hot visitor, as in credit_leads
    )
    status = (
        F.when(F.col("created_at").isNull(), F.lit("missing_key"))
        .when(F.col("_has_touch").isNull(), F.lit("no_paid_touch"))
        .when(F.col("_touch_date").isNull(), F.lit("missing_key"))
        .when(F.col("_touch_date") <= F.col("created_at"), F.lit("attributed"))
        .otherwise(F.lit("before_touch"))
    )
    keyed = joined.select("visitor_id", "lead_id", "created_at", status.alias("status"), *carry)
    return keyed.unionByName(unkeyed)


def lead_attribution_summary(status_rows: DataFrame) -> DataFrame:
    """Lead rows, purchases and amounts per attribution status.

    ``status_rows`` is ``lead_attribution_status`` carrying status_id and
    amount. Columns: status, leads, purchases, amount, purchase_amount.
    """
    return status_rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(F.col("status_id") == PURCHASE_STATUS, F.lit(1))).alias("purchases"),
        F.sum("amount").alias("amount"),
        F.sum(F.when(F.col("status_id") == PURCHASE_STATUS, F.col("amount"))).alias("purchase_amount"),
    )


def purchases_by_touch_tags(credited: DataFrame) -> DataFrame:
    """Credited purchases and their amount per touch tags (utm_*)."""
    return (
        credited.filter(F.col("status_id") == PURCHASE_STATUS)
        .groupBy("utm_source", "utm_medium", "utm_campaign")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))
    )


def attribution_model_comparison(last_click: DataFrame, first_click: DataFrame, linear: DataFrame) -> DataFrame:
    """Purchases and revenue per campaign tags under three attribution models side by side.

    ``last_click`` and ``first_click`` are credited leads of the last and
    first paid touch; ``linear`` is ``linear_attribution_by_campaign``. Tags
    match exactly, NULL matching NULL. A model that never credits a campaign
    leaves its columns NULL there.
    """
    utm = ("utm_source", "utm_medium", "utm_campaign")
    last = purchases_by_touch_tags(last_click).select(
        *[F.col(c).alias(f"l_{c}") for c in utm],
        F.col("purchases").alias("last_click_purchases"),
        F.col("revenue").alias("last_click_revenue"),
    )
    first = purchases_by_touch_tags(first_click).select(
        *[F.col(c).alias(f"f_{c}") for c in utm],
        F.col("purchases").alias("first_click_purchases"),
        F.col("revenue").alias("first_click_revenue"),
    )
    lin = linear.select(
        F.col("source").alias("n_utm_source"),
        F.col("medium").alias("n_utm_medium"),
        F.col("campaign").alias("n_utm_campaign"),
        F.col("credited_purchases").alias("linear_purchases"),
        F.col("credited_revenue").alias("linear_revenue"),
    )

    def same(a: str, b: str):
        cond = None
        for c in utm:
            term = F.col(f"{a}_{c}").eqNullSafe(F.col(f"{b}_{c}"))
            cond = term if cond is None else cond & term
        return cond

    lf = last.join(first, same("l", "f"), "full")
    lf = lf.select(
        *[F.coalesce(F.col(f"l_{c}"), F.col(f"f_{c}")).alias(f"k_{c}") for c in utm],
        "last_click_purchases",
        "last_click_revenue",
        "first_click_purchases",
        "first_click_revenue",
    )
    both = lf.join(lin, same("k", "n"), "full")
    return both.select(
        *[F.coalesce(F.col(f"k_{c}"), F.col(f"n_{c}")).alias(c) for c in utm],
        "last_click_purchases",
        "last_click_revenue",
        "first_click_purchases",
        "first_click_revenue",
        "linear_purchases",
        "linear_revenue",
    )


def linear_attribution_by_campaign(sessions: DataFrame, leads: DataFrame, chunks: int | None = None) -> DataFrame:
    """Linear multi-touch credit: each purchase split equally over earlier paid visits.

    A purchase (status 142, known visitor and time) credits every paid session
    of its visitor dated at or before it, repeats included, with 1/n of the
    purchase and amount/n of revenue (NULL amount counts 0). Purchases with no
    such session are not credited.

    No (purchase, session) pairs are formed. With a visitor's sessions and
    purchases in time order (sessions first at equal times), a purchase's n
    is the running session count at it, and a session's credit is the sum of
    1/n over the purchases after it: two running sums. They are computed in
    chunks of a range partitioning on (visitor, time, tags), which splits
    even one visitor with a third of all sessions over many tasks; per-chunk
    totals carry each sum across a visitor's chunks. Repeated sessions are
    counted into one row first, and only visitors with purchases take part.
    Columns: source, medium, campaign, credited_purchases, credited_revenue.
    """
    events = _purchases_after_visits(sessions, leads, chunks)
    return _shared_credit(events.withColumn("_weight", F.col("_m")), ["visitor_id"])


# Half-lives that one stretch of a visitor's history spans. Half of the range of a double's
# exponents, so the weights of a stretch and of the one before it never overflow or vanish.
_STRETCH = 512


def time_decay_attribution_by_campaign(
    sessions: DataFrame, leads: DataFrame, half_life_days: float = 7.0, chunks: int | None = None
) -> DataFrame:
    """Multi-touch credit that halves with every ``half_life_days`` between visit and purchase.

    Purchases, paid visits and columns are those of ``linear_attribution_by_campaign``;
    only the shares differ. A visit's share of a purchase is 2^(-age / half-life)
    over the sum of that for all the purchase's visits, so the only visit before a
    purchase gets full credit however old it is.

    The purchase's own time cancels out of a share, which leaves one weight per
    visit, 2^(time / half-life), and the same two running sums as for linear
    credit. Such weights outgrow any number type over the decades, so history is
    cut into stretches with weights relative to their start: a purchase belongs to
    the stretch of the last visit before it, and a visit to its own stretch and
    the next one. Visits further back weigh less than a double can tell.
    """
    events = _purchases_after_visits(sessions, leads, chunks)
    visit_time = F.when(F.col("_kind") == 0, F.col("at"))
    in_chunk = Window.partitionBy("visitor_id", "_chunk").orderBy(*_EVENT_ORDER)
    earlier_chunks = Window.partitionBy("visitor_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        events.groupBy("visitor_id", "_chunk")
        .agg(F.max(visit_time).alias("_latest"))
        .select("visitor_id", "_chunk", F.max("_latest").over(earlier_chunks).alias("_carried"))
    )
    running = F.max(visit_time).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    age = _days_since_1970(F.col("_last_visit")) / F.lit(float(half_life_days))
    own = F.floor(F.col("_age") / _STRETCH)
    stretches = F.when(F.col("_kind") == 0, F.array(own, own + 1)).otherwise(F.array(own))
    weighed = (
        events.withColumn("_running", running)
        .join(before, ["visitor_id", "_chunk"])
        .withColumn("_last_visit", F.greatest("_running", "_carried"))
        .filter(F.col("_last_visit").isNotNull())
        .withColumn("_age", age)
        .withColumn("_stretch", F.explode(stretches))
        .withColumn("_weight", F.col("_m") * F.pow(F.lit(2.0), F.col("_age") - F.col("_stretch") * _STRETCH))
    )
    return _shared_credit(weighed, ["visitor_id", "_stretch"])


def _days_since_1970(at: Column) -> Column:
    """Days with fractions, by the wall clock."""
    seconds = F.hour(at) * 3600 + F.minute(at) * 60 + F.date_part(F.lit("SECOND"), at).cast("double")
    return F.datediff(at, F.lit("1970-01-01").cast("date")) + seconds / 86_400


def _purchases_after_visits(sessions: DataFrame, leads: DataFrame, chunks: int | None) -> DataFrame:
    """Purchases and the paid visits before them in time order, cut into chunks and stored.

    Rows are visits (_kind 0, _m of them) or purchases (_kind 1, _w of them with
    the amount _a) of one visitor at one time. Visits after the visitor's last
    purchase are left out.
    """
    spark = sessions.sparkSession
    purchases = (
        leads.filter(
            (F.col("status_id") == PURCHASE_STATUS)
            & F.col("visitor_id").isNotNull()
            & F.col("created_at").isNotNull()
        )
        .groupBy("visitor_id", F.col("created_at").alias("at"))
        .agg(
            F.count(F.lit(1)).alias("_w"),
            F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("_a"),
        )
    )
    buyers = purchases.groupBy("visitor_id").agg(F.max("at").alias("_last_purchase"))
    visits = (
        sessions.filter(is_paid("medium") & F.col("visit_date").isNotNull() & F.col("visitor_id").isNotNull())
        .groupBy("visitor_id", F.col("visit_date").alias("at"), "source", "medium", "campaign")
        .agg(F.count(F.lit(1)).alias("_m"))
        .join(buyers, "visitor_id")
        .filter(F.col("at") <= F.col("_last_purchase"))
    )
    events = visits.select(
        "visitor_id", "at", F.lit(0).alias("_kind"), "source", "medium", "campaign", "_m",
        F.lit(0).cast("long").alias("_w"), F.lit(0).cast("long").alias("_a"),
    ).unionByName(
        purchases.select(
            "visitor_id", "at", F.lit(1).alias("_kind"),
            F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("medium"),
            F.lit(None).cast("string").alias("campaign"), F.lit(0).cast("long").alias("_m"), "_w", "_a",
        )
    )
    n_chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_dir(spark)
    # Materialized so every use sees the same chunk of each row.
    return (
        events.repartitionByRange(n_chunks, "visitor_id", *_EVENT_ORDER)
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def _shared_credit(events: DataFrame, keys: list[str]) -> DataFrame:
    """Split each purchase over the visits before it by their _weight, totalled per campaign tags.

    Only events with equal ``keys`` meet.
    """
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*_EVENT_ORDER)
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    later = by_chunk.rowsBetween(1, Window.unboundedFollowing)

    weight_before = (
        events.groupBy(*keys, "_chunk")
        .agg(F.sum("_weight").alias("_chunk_weight"))
        .select(*keys, "_chunk", F.coalesce(F.sum("_chunk_weight").over(earlier), F.lit(0)).alias("_carry"))
    )
    total = F.col("_carry") + F.sum("_weight").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = (F.col("_kind") == 1) & (F.col("_total") > 0)
    shares = events.join(weight_before, [*keys, "_chunk"]).withColumn("_total", total).select(
        *keys,
        "_chunk",
        *_EVENT_ORDER,
        "_weight",
        F.when(credited, F.col("_w") / F.col("_total")).otherwise(F.lit(0.0)).alias("_q"),
        F.when(credited, F.col("_a") / F.col("_total")).otherwise(F.lit(0.0)).alias("_r"),
    )
    shares_after = (
        shares.groupBy(*keys, "_chunk")
        .agg(F.sum("_q").alias("_cq"), F.sum("_r").alias("_cr"))
        .select(
            *keys,
            "_chunk",
            F.coalesce(F.sum("_cq").over(later), F.lit(0.0)).alias("_later_q"),
            F.coalesce(F.sum("_cr").over(later), F.lit(0.0)).alias("_later_r"),
        )
    )
    # The rest of a chunk is a running sum from its end; a frame up to the end is summed anew for every row.
    backwards = Window.partitionBy(*keys, "_chunk").orderBy(*[F.desc_nulls_last(c) for c in _EVENT_ORDER])
    rest_of_chunk = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        shares.withColumn("_own_q", F.sum("_q").over(rest_of_chunk))
        .withColumn("_own_r", F.sum("_r").over(rest_of_chunk))
        .filter(F.col("_kind") == 0)
        .join(shares_after, [*keys, "_chunk"])
        .groupBy("source", "medium", "campaign")
        .agg(
            F.sum(F.col("_weight") * (F.col("_own_q") + F.col("_later_q"))).alias("credited_purchases"),
            F.sum(F.col("_weight") * (F.col("_own_r") + F.col("_later_r"))).alias("credited_revenue"),
        )
    )


def visitor_paths(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Each visitor's ordered sequence of traffic sources, with a purchase flag.

    Path elements follow visit_date ascending (NULL times last), then source,
    medium, campaign ascending NULLs last: 'organic' for the organic medium,
    '(unknown)' for a NULL medium, else the source, '(none)' when NULL.

    The path is the output row itself, so each visitor's sessions are gathered
    into one array; a visitor's group is bounded by the array it produces.
    Repeated sessions are first counted into one row (a map-side-combined
    aggregation) and expanded again only inside the final array, so repeats
    cross the shuffle once. Columns: visitor_id, sessions, path, purchased.
    """

    def label(step: Column) -> Column:
        return (
            F.when(step["medium"] == "organic", F.lit("organic"))
            .when(step["medium"].isNull(), F.lit("(unknown)"))
            .otherwise(F.coalesce(step["source"], F.lit("(none)")))
        )

    counted = (
        sessions.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id", "visit_date", "source", "medium")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"))
    )
    # Sessions that differ in the campaign alone have one label, so their order never shows.
    step = F.struct(
        F.col("visit_date").isNull().alias("undated"),
        "visit_date",
        F.col("source").isNull().alias("unsourced"),
        "source",
        F.col("medium").isNull().alias("unknown"),
        "medium",
        "copies",
    )
    paths = (
        counted.groupBy("visitor_id")
        .agg(F.sort_array(F.collect_list(step)).alias("_steps"))
        .select("visitor_id", F.flatten(F.transform("_steps", lambda s: F.array_repeat(label(s), s["copies"]))).alias("path"))
        .select("visitor_id", F.size("path").cast("long").alias("sessions"), "path")
    )
    buyers = (
        leads.filter((F.col("status_id") == PURCHASE_STATUS) & F.col("visitor_id").isNotNull())
        .select(F.col("visitor_id").alias("_buyer"))
        .distinct()
    )
    return paths.join(buyers, F.col("visitor_id") == F.col("_buyer"), "left").select(
        "visitor_id", "sessions", "path", F.col("_buyer").isNotNull().alias("purchased")
    )
