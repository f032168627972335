"""Input maintenance jobs: validation with quarantine, dedupe, day-partitioned
ingest and the CRM change-feed merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.operators import crm, quality
from clickmart.sources import SESSIONS, fresh_output_dir, read_table

ATTRIBUTION_TABLES = ("sessions", "leads", "vk_ads", "ya_ads")


def dedupe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session log with exact repeated rows removed."""
    return quality.dedupe_rows(read_table(spark, data_dir, "sessions"))


def validate_inputs(
    spark: SparkSession, data_dir: str, quarantine_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Check the four inputs and quarantine rows breaking a NULL or negative-spend rule.

    Each table is first checked against its declared schema (a missing column
    or another type raises ``SchemaMismatch``). Its rows are then stored under
    ``<quarantine_dir>/<table>``: bad ones in ``passed=false`` with the names of
    their ``broken_rules``, the others in ``passed=true``. Each kind is written by
    itself, as writing both at once would sort them in memory. Returns the rule counts
    (23 rows) and the clean rows of each table, unchanged.
    """
    counts = []
    clean = {}
    for table in ATTRIBUTION_TABLES:
        df = read_table(spark, data_dir, table, verify=True)
        counts.append(quality.rule_counts(df, table))
        checked = quality.with_broken_rules(df, table)
        folder = f"{quarantine_dir.rstrip('/')}/{table}"
        for passed in ("false", "true"):
            checked.filter(f"passed = {passed}").drop("passed").write.mode("overwrite").parquet(f"{folder}/passed={passed}")
        clean[table] = spark.read.schema(checked.schema).parquet(folder).filter("passed").select(*df.columns)
    return reduce(DataFrame.unionByName, counts), clean


def validate_marketing_inputs(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rule counts of the four attribution inputs, with bad rows quarantined and clean rows stored."""
    folder = quarantine_dir or fresh_output_dir(spark, "quarantine")
    report, _ = validate_inputs(spark, data_dir, folder)
    return report


def restore_session_tags(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Recover lost campaign tags from landing pages and store the repaired session log."""
    folder = table_dir or fresh_output_dir(spark, "restored_sessions")
    sessions = read_table(spark, data_dir, "sessions").select(*SESSIONS.fieldNames())
    quality.restore_session_tags(sessions).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def load_sessions_by_day(spark: SparkSession, sessions: DataFrame, table_dir: str) -> DataFrame:
    """Store ``sessions`` partitioned by visit_day, replacing the days it loads.

    Dynamic partition overwrite rewrites only the visit_day partitions present
    in this load (NULL days land in their own default partition), so loading
    the same export twice leaves the same content rather than a doubled one,
    and days absent from the load are untouched. Rows are not changed.
    Rows are rebalanced by day before the write: a day lands in few files, and
    adaptive execution splits a busy one over several writers.
    """
    staged = (
        sessions.select(*SESSIONS.fieldNames()).withColumn("visit_day", F.to_date("visit_date")).hint("rebalance", "visit_day")
    )
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("visit_day")
        .parquet(table_dir)
    )
    return read_sessions_by_day(spark, table_dir)


def read_sessions_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = T.StructType([*SESSIONS.fields, T.StructField("visit_day", T.DateType())])
    return spark.read.schema(schema).parquet(table_dir)


def ingest_sessions_by_day(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load a session export into the day-partitioned sessions table."""
    folder = table_dir or fresh_output_dir(spark, "sessions_by_day")
    return load_sessions_by_day(spark, read_table(spark, data_dir, "sessions"), folder)


def lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead's stages and amounts with the period each held."""
    changes, _ = crm.split_changes(read_table(spark, data_dir, "lead_changes"))
    return crm.lead_history(read_table(spark, data_dir, "leads"), changes)


def lead_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the CRM change feed into the leads table and store the result.

    Invalid changes go to ``<output_dir>/quarantine`` with their reason; the
    merged leads go to ``<output_dir>/leads``. The merge is a pure function of
    the inputs, so a restart after a stop reapplies nothing twice.
    """
    folder = (output_dir or fresh_output_dir(spark, "lead_upsert")).rstrip("/")
    leads = read_table(spark, data_dir, "leads")
    changes = read_table(spark, data_dir, "lead_changes")
    valid, invalid = crm.split_changes(changes)
    invalid.write.mode("overwrite").parquet(f"{folder}/quarantine")
    merged = crm.merge_changes(leads, valid)
    merged.select(*crm.LEAD_STATE_COLUMNS).write.mode("overwrite").parquet(f"{folder}/leads")
    return spark.read.parquet(f"{folder}/leads")
