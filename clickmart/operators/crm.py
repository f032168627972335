"""Merging the CRM change feed into the leads table.

The feed is delivered at least once and partly late. A change is applied by
its (changed_at, change_id) position, never by arrival, so the merged state
is a pure function of the base table and the set of valid changes. That
makes every rerun or restart idempotent: a redelivered change has the same
change_id and collapses to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_OPS = ("upsert", "delete")
LEAD_STATE_COLUMNS = ("lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id", "updated_at")


def change_problem(op: str | Column = "op", lead_id: str | Column = "lead_id") -> Column:
    """Why a change is invalid: 'empty_lead_id', 'invalid_op', or NULL when valid."""
    op_c = F.col(op) if isinstance(op, str) else op
    id_c = F.col(lead_id) if isinstance(lead_id, str) else lead_id
    return (
        F.when(id_c.isNull() | (id_c == ""), F.lit("empty_lead_id"))
        .when(op_c.isNull() | ~op_c.isin(*VALID_OPS), F.lit("invalid_op"))
    )


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid changes with one row per change_id, invalid rows with a ``reason``)."""
    tagged = changes.withColumn("reason", change_problem())
    invalid = tagged.filter(F.col("reason").isNotNull())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["change_id"])
    return valid, invalid


def base_state(leads: DataFrame) -> DataFrame:
    """One row per lead_id: its row with the greatest (created_at, status_id, amount, closing_reason).

    NULLs rank lowest. Rows with a NULL lead_id are left out.
    """
    best = F.max(
        F.struct("created_at", "status_id", "amount", "closing_reason", "visitor_id")
    ).alias("b")
    return (
        leads.filter(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(best)
        .select("lead_id", "b.visitor_id", "b.created_at", "b.amount", "b.closing_reason", "b.status_id")
    )


def merge_changes(leads: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Each lead's current state after applying the valid changes in order.

    An upsert sets status_id and closing_reason, and amount when given; on an
    absent lead it creates one with a NULL visitor and created_at = changed_at.
    A delete removes the lead; a later upsert recreates it. updated_at is the
    time of the last applied change (NULL when none).

    Only the changes after a lead's last delete matter, so per lead the job
    needs the last delete, the first and last later upserts and the last
    later non-NULL amount: all aggregates keyed by lead_id, with no per-lead
    sequential replay.
    """
    order = F.struct("changed_at", "change_id")
    ch = valid_changes.select("lead_id", "changed_at", "change_id", "op", "status_id", "amount", "closing_reason")
    last_delete = (
        ch.filter(F.col("op") == "delete")
        .groupBy("lead_id")
        .agg(F.max(order).alias("_last_delete"))
    )
    after = ch.join(last_delete, "lead_id", "left").filter(
        F.col("_last_delete").isNull() | (order > F.col("_last_delete"))
    )
    upserts = after.filter(F.col("op") == "upsert")
    summary = upserts.groupBy("lead_id").agg(
        F.min_by("changed_at", order).alias("_first_at"),
        F.max_by(F.struct("status_id", "closing_reason", "changed_at"), order).alias("_last"),
        F.max_by("amount", F.when(F.col("amount").isNotNull(), order)).alias("_amount"),
    )
    deletes = last_delete.select("lead_id", F.lit(True).alias("_deleted"), "_last_delete")
    base = base_state(leads).withColumn("_in_base", F.lit(True))
    state = base.join(deletes, "lead_id", "full").join(summary, "lead_id", "full")
    deleted = F.coalesce(F.col("_deleted"), F.lit(False))
    has_upsert = F.col("_last").isNotNull()
    from_base = F.col("_in_base").isNotNull() & ~deleted
    merged = state.filter(from_base | has_upsert).select(
        "lead_id",
        F.when(from_base, F.col("visitor_id")).alias("visitor_id"),
        F.when(from_base, F.col("created_at")).otherwise(F.col("_first_at")).alias("created_at"),
        F.when(F.col("_amount").isNotNull(), F.col("_amount"))
        .when(from_base, F.col("amount"))
        .alias("amount"),
        F.when(has_upsert, F.col("_last.closing_reason")).otherwise(F.col("closing_reason")).alias("closing_reason"),
        F.when(has_upsert, F.col("_last.status_id")).otherwise(F.col("status_id")).alias("status_id"),
        F.when(has_upsert, F.col("_last.changed_at")).alias("updated_at"),
    )
    return merged


def lead_history(leads: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Every state a lead has held, with the period it held.

    A lead's base state comes first, then the state after each upsert in
    (changed_at, change_id) order, even one that changed nothing. A state ends
    with the lead's next change, upsert or delete; valid_to is NULL for the
    current one. An upsert without an amount keeps the amount since the last
    delete. Columns: lead_id, version (from 1, running on across deletes),
    valid_from, valid_to, status_id, amount, closing_reason.
    """
    base = base_state(leads).select(
        "lead_id",
        F.lit(None).cast("long").alias("change_id"),
        F.col("created_at").alias("valid_from"),
        F.lit(0).alias("_step"),
        "status_id",
        "amount",
        "closing_reason",
    )
    is_delete = F.col("op") == "delete"
    changes = valid_changes.select(
        "lead_id",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.when(is_delete, F.lit(2)).otherwise(F.lit(1)).alias("_step"),
        "status_id",
        F.when(~is_delete, F.col("amount")).alias("amount"),
        "closing_reason",
    )
    order = [F.col("_step") > 0, F.col("valid_from"), F.col("change_id")]
    per_lead = Window.partitionBy("lead_id").orderBy(*order)
    since_delete = Window.partitionBy("lead_id", "_life").orderBy(*order)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    deleted = F.col("_step") == 2
    return (
        base.unionByName(changes)
        .withColumn("valid_to", F.lead("valid_from").over(per_lead))
        .withColumn("version", F.count(F.when(~deleted, F.lit(1))).over(per_lead.rowsBetween(*so_far)).cast("int"))
        .withColumn("_life", F.count(F.when(deleted, F.lit(1))).over(per_lead.rowsBetween(*so_far)))
        .withColumn("amount", F.last("amount", ignorenulls=True).over(since_delete.rowsBetween(*so_far)))
        .filter(~deleted)
        .select("lead_id", "version", "valid_from", "valid_to", "status_id", "amount", "closing_reason")
    )
