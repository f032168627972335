"""Keyed tables behind the live campaign mart, updated one micro-batch at a time.

The mart is additive over visitors: each visitor's touch contributes one
touch, its (touch, credited lead) pairs and their revenue to one mart key.
Two tables keep what a batch needs to revise those sums:

- ``touches``: each visitor's last paid touch, with the one it had before;
- ``leads``: every lead received so far, stored whole every few batches.

One aggregation over a batch's sessions and the stored touches finds the
visitors whose touch or leads changed, with their old and their new touch. What
the old touch added is emitted with a negative sign next to what the new one
adds. Summing those deltas per mart key keeps the mart exact even when a late
paid session moves a touch to another day or campaign. Only touches of visitors
with leads meet the leads. Nothing is gathered per visitor: a visitor with a
third of all leads is one join key that adaptive execution splits, and its lead
totals are a map-side-combined aggregation.

Both tables are stored in parts by a hash of the visitor, and a batch reads only
the parts that hold its own visitors.

Every read is limited to batches before the current one (plus the current
batch's own lead folder), and every write replaces the current batch's
folders, so a replayed batch produces the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.operators.attribution import credited_totals
from clickmart.operators.touches import last_paid_touch, latest_first
from clickmart.streaming import changelog

UTM = ["utm_source", "utm_medium", "utm_campaign"]
COUNT_KEYS = [*UTM, "day"]
COUNT_VALUES = ["touches", "visitors", "leads", "purchases", "revenue", "revenue_values"]

TOUCH_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
    ]
)
LEAD_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("amount", T.LongType()),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in UTM],
        T.StructField("day", T.IntegerType()),
        *[T.StructField(c, T.LongType()) for c in COUNT_VALUES],
    ]
)
REVISION_SCHEMA = T.StructType(
    [
        *TOUCH_SCHEMA.fields,
        T.StructField("had_touch", T.BooleanType()),
        *[T.StructField(f"old_{field.name}", field.dataType) for field in TOUCH_SCHEMA.fields[1:]],
        T.StructField("has_leads", T.BooleanType()),
    ]
)
VISITOR_KEY = "visitor_id"

# Rows entering a batch: paid sessions (kind 0) and leads (kind 1).
EVENT_COLUMNS = [
    "kind",
    "visitor_id",
    "visit_date",
    "source",
    "medium",
    "campaign",
    "lead_id",
    "created_at",
    "status_id",
    "amount",
]


def _in_parts(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, changelog.PART_FIELD])


def contributions(touches: DataFrame, leads: DataFrame) -> DataFrame:
    """What each visitor's touch adds to its mart key (one row per touched visitor).

    A dated touch of a known visitor pairs with each lead created at or after
    it, or once with none; an undated touch or the NULL visitor credits no
    lead, and the NULL visitor adds no visitors either. The crediting is the
    batch mart's own (``credited_totals``). Touches say whether their visitor
    ``has_leads``; the others need no join.
    """
    alone = touches.filter(~F.col("has_leads"))
    totals = credited_totals(touches.filter("has_leads"), leads).unionByName(alone, allowMissingColumns=True)
    known = F.col("visitor_id").isNotNull()

    def total(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return totals.select(
        "visitor_id",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        F.datediff(F.to_date("visit_date"), F.lit("1970-01-01").cast("date")).alias("day"),
        F.lit(1).cast("long").alias("touches"),
        F.when(known, F.greatest(total("_pairs"), F.lit(1).cast("long"))).otherwise(F.lit(0).cast("long")).alias(
            "visitors"
        ),
        total("_leads").alias("leads"),
        total("_purchases").alias("purchases"),
        total("_revenue").alias("revenue"),
        total("_revenue_values").alias("revenue_values"),
    )


def revised_touches(sessions: DataFrame, stored: DataFrame, leads: DataFrame) -> DataFrame:
    """The visitors whose last paid touch or leads change, with their touch before and after.

    ``sessions`` are new paid sessions, ``stored`` the touches before, and ``leads``
    the visitors of all leads, with ``is_new``. Visitors without a touch are left out.
    """
    rows = (
        sessions.select(VISITOR_KEY, latest_first().alias("new"))
        .unionByName(stored.select(VISITOR_KEY, latest_first().alias("old")), allowMissingColumns=True)
        .unionByName(leads.select(VISITOR_KEY, "is_new"), allowMissingColumns=True)
    )
    per_visitor = rows.groupBy(VISITOR_KEY).agg(F.min("new").alias("new"), F.min("old").alias("old"), F.max("is_new").alias("new_leads"))
    moved = F.coalesce(F.col("new") < F.col("old"), F.col("new").isNotNull())
    values = TOUCH_SCHEMA.fieldNames()[1:]
    return (
        per_visitor.withColumn("touch", F.when(moved, F.col("new")).otherwise(F.col("old")))
        .filter(F.col("touch").isNotNull() & (moved | F.coalesce("new_leads", F.lit(False))))
        .select(
            VISITOR_KEY,
            *[F.col(f"touch.{c}").alias(c) for c in values],
            F.col("old").isNotNull().alias("had_touch"),
            *[F.col(f"old.{c}").alias(f"old_{c}") for c in values],
            F.col("new_leads").isNotNull().alias("has_leads"),
        )
    )


def apply_batch(events: DataFrame, tables: dict[str, str], batch_id: int, compact_every: int) -> None:
    """Fold one batch of paid sessions and leads into the stored tables and counts.

    ``tables`` names the folders of 'touches', 'leads' and 'counts'.
    """
    spark = events.sparkSession
    in_parts = F.col(changelog.PART).isin(changelog.parts_of(events, VISITOR_KEY))
    new_leads = events.filter(F.col("kind") == 1).select(*LEAD_SCHEMA.fieldNames())
    changelog.append_rows(changelog.with_part(new_leads, VISITOR_KEY), tables["leads"], batch_id)

    def stored(name: str, schema: T.StructType, upto: int) -> DataFrame:
        return changelog.read_appended(spark, tables[name], _in_parts(schema), upto).filter(in_parts).drop(changelog.PART)

    leads_before = stored("leads", LEAD_SCHEMA, batch_id - 1)
    added_leads = spark.read.schema(LEAD_SCHEMA).parquet(f"{tables['leads'].rstrip('/')}/{changelog.BATCH}={batch_id}").drop(changelog.PART)
    with_leads = leads_before.withColumn("is_new", F.lit(False)).unionByName(added_leads.withColumn("is_new", F.lit(True)))
    revised = revised_touches(events.filter(F.col("kind") == 0), stored("touches", TOUCH_SCHEMA, batch_id - 1), with_leads)
    changelog.append_rows(changelog.with_part(revised, VISITOR_KEY), tables["touches"], batch_id)

    revised = spark.read.schema(REVISION_SCHEMA).parquet(f"{tables['touches'].rstrip('/')}/{changelog.BATCH}={batch_id}")
    values = TOUCH_SCHEMA.fieldNames()[1:]
    before = revised.filter("had_touch").select(VISITOR_KEY, *[F.col(f"old_{c}").alias(c) for c in values], "has_leads")
    current = contributions(revised.select(VISITOR_KEY, *values, "has_leads"), leads_before.unionByName(added_leads))
    old = contributions(before, leads_before)
    deltas = current.select(*COUNT_KEYS, *COUNT_VALUES).unionByName(
        old.select(*COUNT_KEYS, *[(-F.col(c)).alias(c) for c in COUNT_VALUES])
    )
    merge_counts(deltas, tables["counts"], batch_id)
    changelog.compact_appended(spark, tables["leads"], _in_parts(LEAD_SCHEMA), batch_id, compact_every)
    changelog.compact_appended(
        spark, tables["touches"], _in_parts(TOUCH_SCHEMA), batch_id, compact_every, lambda rows: changelog.with_part(last_paid_touch(rows), VISITOR_KEY)
    )
    changelog.compact(spark, tables["counts"], COUNTS_SCHEMA, COUNT_KEYS, batch_id, compact_every)


def merge_counts(deltas: DataFrame, counts_dir: str, batch_id: int) -> None:
    """Add contribution deltas to the stored per-key counts, storing only keys that changed."""
    spark = deltas.sparkSession
    change = (
        deltas.groupBy(*COUNT_KEYS)
        .agg(*[F.sum(c).alias(f"d_{c}") for c in COUNT_VALUES])
        .filter(F.greatest(*[F.abs(F.col(f"d_{c}")) for c in COUNT_VALUES]) > 0)
    )
    before = changelog.read_current(spark, counts_dir, COUNTS_SCHEMA, COUNT_KEYS, upto_batch=batch_id - 1)
    cond = None
    for k in COUNT_KEYS:
        term = change[k].eqNullSafe(before[k])
        cond = term if cond is None else cond & term
    merged = change.join(before, cond, "left").select(
        *[change[k] for k in COUNT_KEYS],
        *[(F.coalesce(before[c], F.lit(0)) + change[f"d_{c}"]).alias(c) for c in COUNT_VALUES],
    )
    changelog.write_changes(merged, counts_dir, batch_id, deleted=F.col("touches") <= 0)
