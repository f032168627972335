"""Data-quality rules for the attribution inputs: rule counts, quarantine, dedupe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import plain_spelling
from clickmart.functions.urls import url_parameter

# Columns whose NULLs break attribution, per table, in report order.
NULL_RULES = {
    "sessions": ("visitor_id", "visit_date", "medium"),
    "leads": ("visitor_id", "lead_id", "created_at", "status_id"),
    "vk_ads": ("campaign_date", "utm_source", "utm_medium", "utm_campaign", "daily_spent"),
    "ya_ads": ("campaign_date", "utm_source", "utm_medium", "utm_campaign", "daily_spent"),
}
# Tables whose daily_spent must not be negative.
SPEND_TABLES = ("vk_ads", "ya_ads")


def row_rules(table: str) -> dict[str, Column]:
    """Per-row rule tests of a table: rule name -> Column that is true when broken."""
    rules = {f"null_{c}": F.col(c).isNull() for c in NULL_RULES[table]}
    if table in SPEND_TABLES:
        rules["negative_daily_spent"] = F.coalesce(F.col("daily_spent") < 0, F.lit(False))
    return rules


def rule_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows breaking each rule of ``table``, zero counts included.

    repeated_row counts rows identical in every column to an earlier one (a
    row present k times adds k - 1). Rows are first counted per 128-bit hash of
    all their columns, combined before the shuffle, so that neither long texts
    nor heavy repetition travel; the rule counts are then weighted sums.
    Columns: table_name, rule, bad_rows, total_rows.
    """
    rules = row_rules(table)
    # A hash passes over NULLs, so it also gets which columns are NULL.
    cells = [cell for name in df.columns for cell in (F.col(name).isNull(), F.col(name))]
    same_row = [F.xxhash64(F.lit(seed), *cells).alias(f"_hash_{seed}") for seed in (1, 2)]
    distinct_rows = df.groupBy(*same_row, *[test.alias(name) for name, test in rules.items()]).agg(F.count(F.lit(1)).alias("_copies"))
    sums = distinct_rows.agg(
        F.sum("_copies").alias("_total"),
        *[F.sum(F.when(F.col(name), F.col("_copies")).otherwise(0)).alias(name) for name in rules],
        F.sum(F.col("_copies") - 1).alias("repeated_row"),
    )
    names = [*rules, "repeated_row"]
    long = sums.select(
        F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("total_rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("bad_rows"))
                    for n in names
                ]
            )
        ).alias("r"),
    )
    return long.select(F.lit(table).alias("table_name"), "r.rule", "r.bad_rows", "total_rows")


def broken_rules(table: str) -> Column:
    """Array of the names of the row rules a row breaks (empty when clean)."""
    rules = row_rules(table)
    return F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()]),
        lambda x: x.isNotNull(),
    )


def with_broken_rules(df: DataFrame, table: str) -> DataFrame:
    """The rows with ``broken_rules``, and ``passed``: whether these are none."""
    return df.withColumn("broken_rules", broken_rules(table)).withColumn("passed", F.size("broken_rules") == 0)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, all columns compared, NULL equal to NULL.

    Rows differing only by case or white space are different rows and all stay.
    """
    return df.distinct()


def restore_session_tags(sessions: DataFrame) -> DataFrame:
    """Fill lost campaign tags from the utm_* parameters of the landing page.

    Only a NULL source, medium or campaign is filled; empty text is a value and
    stays. Every row is kept. Added column: tags_restored, how many of the
    three were filled.
    """
    tags = ("source", "medium", "campaign")
    found = sessions.withColumns({f"_{c}": url_parameter("landing_page", f"utm_{c}") for c in tags})
    filled = [(F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in tags]
    return found.select(
        *[F.coalesce(F.col(c), F.col(f"_{c}")).alias(c) if c in tags else F.col(c) for c in sessions.columns],
        (filled[0] + filled[1] + filled[2]).alias("tags_restored"),
    )


def with_plain_tags(rows: DataFrame, *tags: str) -> DataFrame:
    """The rows with white space around their tags removed and the tags in lower case, then one copy of each row."""
    return dedupe_rows(rows.withColumns({tag: plain_spelling(tag) for tag in tags}))
