"""Streaming jobs that report bursts of visits, leads right after an ad visit, and stalled leads.

They follow the rules of ``jobs``: late rows revise earlier results, and a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickmart.operators import alerts, crm
from clickmart.sources.schemas import LEAD_CHANGES, LEADS
from clickmart.streaming import changelog
from clickmart.streaming.changelog import PART, PART_FIELD
from clickmart.streaming.jobs import StreamFolders, read_stream, start_combined

# --- bursts of visits -----------------------------------------------------------------------

HALF_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("half_hour", T.LongType()),
        T.StructField("first_visit", T.TimestampNTZType()),
        T.StructField("last_visit", T.TimestampNTZType()),
        T.StructField("visits", T.LongType()),
        T.StructField("paid_visits", T.LongType()),
    ]
)


def start_visit_bursts(spark: SparkSession, folders: StreamFolders) -> list[StreamingQuery]:
    """Keep each visitor's visits summed per half hour; ``visit_bursts`` joins these up.

    Each batch stores the sums of its own visits. A late visit adds to its own
    half hour, and with it changes the bursts around it. Sums are combined before
    the shuffle, so a robot is no heavier than other visitors.
    """
    visits = read_stream(spark, folders, "sessions").select("visitor_id", "visit_date", "medium")
    return [start_combined(visits, folders, "visit_half_hours", HALF_HOUR_SCHEMA, alerts.half_hours, alerts.combined_half_hours)]


def visit_bursts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The current bursts of visits."""
    summed = changelog.read_appended(spark, folders.result("visit_half_hours"), HALF_HOUR_SCHEMA)
    return alerts.visit_bursts(alerts.combined_half_hours(summed))


# --- leads within an hour of an ad visit ------------------------------------------------------

# Stored with the number of their day as part, so that a batch reads only the days it needs.
VISIT_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        PART_FIELD,
    ]
)
LEAD_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("copies", T.LongType()),
        PART_FIELD,
    ]
)
QUICK_LEAD_KEYS = ["visitor_id", "lead_id", "created_at"]
QUICK_LEAD_SCHEMA = T.StructType(
    [
        *LEAD_SCHEMA.fields[:4],
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
    ]
)


def _on_day(rows: DataFrame, at: str) -> DataFrame:
    return rows.withColumn(PART, F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")))


def _days(rows: DataFrame) -> set[int]:
    return {r[PART] for r in rows.select(PART).distinct().collect()}


def _revise_quick_leads(folders: StreamFolders):
    """foreachBatch sink: find the ad visits of new leads, and of stored leads whose visitors have new visits."""
    visits_dir, leads_dir, found_dir = (folders.result(f"quick_leads_{name}") for name in ("visits", "leads", "found"))

    def sink(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        new_visits = _on_day(alerts.ad_instants(events.filter("visit_date IS NOT NULL")), "visit_date")
        new_leads = events.filter("created_at IS NOT NULL").groupBy(*QUICK_LEAD_KEYS).agg(F.count("*").alias("copies"))
        changelog.append_rows(new_visits, visits_dir, batch_id)
        changelog.append_rows(_on_day(new_leads, "created_at"), leads_dir, batch_id)
        visits = changelog.read_appended(spark, visits_dir, VISIT_SCHEMA, batch_id)
        leads = changelog.read_appended(spark, leads_dir, LEAD_SCHEMA, batch_id)
        added = [spark.read.schema(schema).parquet(f"{folder}/{changelog.BATCH}={batch_id}") for folder, schema in ((visits_dir, VISIT_SCHEMA), (leads_dir, LEAD_SCHEMA))]
        visited, left = map(_days, added)

        visitors = added[0].select("visitor_id").union(added[1].select("visitor_id")).distinct()
        lead_days = left | visited | {day + 1 for day in visited}
        affected = leads.filter(F.col(PART).isin(lead_days)).join(visitors, "visitor_id", "left_semi")
        affected = affected.groupBy(*QUICK_LEAD_KEYS).agg(F.sum("copies").alias("copies"))
        # Few visitors leave leads, so only their visits are sorted by time.
        near = visits.filter(F.col(PART).isin(lead_days | {day - 1 for day in lead_days})).join(affected, "visitor_id", "left_semi")
        found = alerts.leads_after_ad_visit(affected, alerts.ad_instants(near))
        changelog.write_changes(found.select(*QUICK_LEAD_SCHEMA.fieldNames()), found_dir, batch_id)
        changelog.compact_appended(spark, visits_dir, VISIT_SCHEMA, batch_id, folders.compact_every)
        changelog.compact_appended(spark, leads_dir, LEAD_SCHEMA, batch_id, folders.compact_every)
        changelog.compact(spark, found_dir, QUICK_LEAD_SCHEMA, QUICK_LEAD_KEYS, batch_id, folders.compact_every)

    return sink


def start_quick_leads(spark: SparkSession, folders: StreamFolders) -> list[StreamingQuery]:
    """Report each lead left within an hour of an ad visit, whichever of the two arrives first.

    Visits and leads are stored by day. A batch looks only at the days of its own
    rows and the days next to them, and only at their visitors, so its cost follows
    the new rows and not the age of the job.
    """
    sessions = read_stream(spark, folders, "sessions").select("visitor_id", "visit_date", "source", "medium", "campaign")
    leads = read_stream(spark, folders, "leads").select("visitor_id", "lead_id", "created_at")
    query = (
        sessions.unionByName(leads.filter(F.col("visitor_id").isNotNull()), allowMissingColumns=True)
        .writeStream.outputMode("append")
        .queryName("clickmart_quick_leads")
        .foreachBatch(_revise_quick_leads(folders))
        .option("checkpointLocation", folders.checkpoint("quick_leads"))
        .trigger(**folders.trigger)
        .start()
    )
    return [query]


def quick_leads(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The current quick leads, one row for each row of the leads table."""
    found = changelog.read_current(spark, folders.result("quick_leads_found"), QUICK_LEAD_SCHEMA, QUICK_LEAD_KEYS)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return found.withColumn("_copy", copies).drop("_copy", "copies")


# --- stalled leads ------------------------------------------------------------------------------

CHANGE_SCHEMA = T.StructType([*LEAD_CHANGES.fields, PART_FIELD])
BASE_SCHEMA = T.StructType([*LEADS.fields, PART_FIELD])
STAGE_KEYS = ["lead_id", "since"]
STAGE_SCHEMA = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("since", T.TimestampNTZType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("until", T.TimestampNTZType()),
        PART_FIELD,
    ]
)
LATEST_SCHEMA = T.StructType([T.StructField("at", T.TimestampNTZType())])


def _revise_stages(folders: StreamFolders):
    """foreachBatch sink: work out the stages of the leads that changed, from all their changes so far."""
    changes_dir, stages_dir, latest_dir, base_dir = (folders.result(f"stalled_{name}") for name in ("changes", "stages", "latest", "base"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changelog.append_rows(changelog.with_part(batch, "lead_id"), changes_dir, batch_id)
        changelog.append_rows(batch.agg(F.max("changed_at").alias("at")), latest_dir, batch_id)
        added = spark.read.schema(CHANGE_SCHEMA).parquet(f"{changes_dir}/{changelog.BATCH}={batch_id}")
        changed = added.select("lead_id")
        if batch_id == 0:  # leads that never change can stall, too
            changed = changed.union(spark.read.schema(BASE_SCHEMA).parquet(base_dir).select("lead_id"))
        changed = changed.distinct()
        in_parts = F.col(PART).isin(changelog.parts_of(changed, "lead_id"))

        def of_changed(rows: DataFrame) -> DataFrame:
            return rows.filter(in_parts).join(changed, "lead_id", "left_semi").drop(PART)

        changes, _ = crm.split_changes(of_changed(changelog.read_appended(spark, changes_dir, CHANGE_SCHEMA, batch_id)))
        base = of_changed(spark.read.schema(BASE_SCHEMA).parquet(base_dir))
        new = alerts.long_open_stages(crm.lead_history(base, changes)).withColumn(changelog.DELETED, F.lit(False))
        before = changelog.read_current(spark, stages_dir, STAGE_SCHEMA, STAGE_KEYS, batch_id - 1, where=in_parts)
        old = of_changed(before).withColumn(changelog.DELETED, F.lit(True))
        # A stage that is both old and new stays, with its new values.
        latest = F.min_by(F.struct("status_id", "until", changelog.DELETED), changelog.DELETED).alias("_row")
        rows = old.unionByName(new).groupBy(*STAGE_KEYS).agg(latest).select(*STAGE_KEYS, "_row.*")
        changelog.write_changes(changelog.with_part(rows, "lead_id"), stages_dir, batch_id, deleted=F.col(changelog.DELETED))
        changelog.compact_appended(spark, changes_dir, CHANGE_SCHEMA, batch_id, folders.compact_every)
        changelog.compact(spark, stages_dir, STAGE_SCHEMA, STAGE_KEYS, batch_id, folders.compact_every)

    return sink


def start_stalled_leads(spark: SparkSession, folders: StreamFolders, leads: DataFrame) -> list[StreamingQuery]:
    """Follow the stages of leads as changes stream in from the CRM.

    ``leads`` is the export that the changes apply to. It is stored at the first
    start; leads that are new since come in through the feed. A batch reads only
    the parts of the stored tables that hold its own leads.
    """
    base_dir = folders.result("stalled_base")
    if not changelog.path_exists(spark, f"{base_dir}/_SUCCESS"):
        base = crm.base_state(leads).select(*LEADS.fieldNames())
        changelog.replace_rows(changelog.with_part(base, "lead_id"), base_dir)
    query = (
        read_stream(spark, folders, "lead_changes")
        .writeStream.outputMode("append")
        .queryName("clickmart_stalled_leads")
        .foreachBatch(_revise_stages(folders))
        .option("checkpointLocation", folders.checkpoint("stalled_leads"))
        .trigger(**folders.trigger)
        .start()
    )
    return [query]


def stalled_leads(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The leads whose open stage lasted a week by the latest time that the CRM has told of."""
    stages = changelog.read_current(spark, folders.result("stalled_stages"), STAGE_SCHEMA, STAGE_KEYS)
    changed = spark.read.schema(LATEST_SCHEMA).parquet(f"{folders.result('stalled_latest')}/{changelog.BATCH}=*")
    created = spark.read.schema(BASE_SCHEMA).parquet(folders.result("stalled_base")).select(F.col("created_at").alias("at"))
    latest = changed.union(created).agg(F.max("at")).first()[0]
    return alerts.stalled_leads(stages, F.lit(latest and latest.isoformat()).cast("timestamp_ntz"))
