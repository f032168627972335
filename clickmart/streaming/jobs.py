"""Structured Streaming jobs that keep attribution results current.

Inputs arrive as Parquet files in one landing folder per table
(``<landing>/<table>/``). Every job records its progress in a checkpoint
folder, so a restart after a stop resumes after the last committed
micro-batch: no file is lost or read twice, and results stored through
``changelog`` apply each batch exactly once. Late and out-of-order rows are
never dropped: the aggregations keep no watermark, and an earlier result is
revised whenever a later row changes it.

``trigger`` is either ``{"availableNow": True}`` (process everything present,
then stop: the incremental batch mode) or e.g.
``{"processingTime": "1 minute"}`` for an always-on job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions import ad_channel, is_paid, one_feed_cost, traffic_source
from clickmart.operators import kpis
from clickmart.operators.attribution import LEAD_COLUMNS, as_utm, credit_leads
from clickmart.operators.touches import last_paid_touch
from clickmart.sources import LEADS, TABLES, read_table
from clickmart.streaming import changelog, visitor_totals

UTM = ["utm_source", "utm_medium", "utm_campaign"]


@dataclass
class StreamFolders:
    """Where a streaming job reads, keeps progress and stores results."""

    landing: str
    results: str
    checkpoints: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    max_files_per_trigger: int | None = None
    compact_every: int = changelog.DEFAULT_COMPACT_EVERY

    def table(self, name: str) -> str:
        return f"{self.landing.rstrip('/')}/{name}"

    def result(self, name: str) -> str:
        return f"{self.results.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints.rstrip('/')}/{name}"


def read_stream(spark: SparkSession, folders: StreamFolders, name: str) -> DataFrame:
    """New rows of one table's landing folder, typed with the declared schema."""
    reader = spark.readStream.schema(TABLES[name])
    if folders.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", folders.max_files_per_trigger)
    return reader.parquet(folders.table(name))


def _keyed_sink(table_dir: str, schema: T.StructType, keys: list[str], compact_every: int):
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_changes(batch, table_dir, batch_id)
        changelog.compact(batch.sparkSession, table_dir, schema, keys, batch_id, compact_every)

    return sink


def start_keyed(
    updates: DataFrame, folders: StreamFolders, name: str, schema: T.StructType, keys: list[str]
) -> StreamingQuery:
    """Run an aggregation in update mode, storing changed keys per batch."""
    return (
        updates.writeStream.outputMode("update")
        .queryName(f"clickmart_{name}")
        .foreachBatch(_keyed_sink(folders.result(name), schema, keys, folders.compact_every))
        .option("checkpointLocation", folders.checkpoint(name))
        .trigger(**folders.trigger)
        .start()
    )


def start_combined(
    rows: DataFrame,
    folders: StreamFolders,
    name: str,
    schema: T.StructType,
    summarise: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Append each batch's own summary; ``combine`` makes one of several, whatever their order.

    Meant for results with a row per visitor: unlike a streaming aggregation it
    holds no state, whose upkeep grows with all visitors ever seen.
    """
    table_dir = folders.result(name)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.append_rows(summarise(batch), table_dir, batch_id)
        changelog.compact_appended(batch.sparkSession, table_dir, schema, batch_id, folders.compact_every, combine)

    return (
        rows.writeStream.outputMode("append")
        .queryName(f"clickmart_{name}")
        .foreachBatch(sink)
        .option("checkpointLocation", folders.checkpoint(name))
        .trigger(**folders.trigger)
        .start()
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for availableNow queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# --- traffic -----------------------------------------------------------------------------

VISITS_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("visitors_count", T.LongType())])


def start_visits_per_source(spark: SparkSession, folders: StreamFolders) -> list[StreamingQuery]:
    """Live visits per main traffic source."""
    counts = (
        read_stream(spark, folders, "sessions")
        .groupBy(traffic_source("source").alias("source"))
        .agg(F.count("visitor_id").alias("visitors_count"))
    )
    return [start_keyed(counts, folders, "visits_per_source", VISITS_SCHEMA, ["source"])]


def visits_per_source(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return changelog.read_current(spark, folders.result("visits_per_source"), VISITS_SCHEMA, ["source"])


DAILY_PAID_SCHEMA = T.StructType(
    [
        T.StructField("visit_date", T.DateType()),
        T.StructField("visitors_count", T.LongType()),
        T.StructField("smc", T.StringType()),
    ]
)


def start_daily_paid_visits(spark: SparkSession, folders: StreamFolders) -> list[StreamingQuery]:
    """Live paid sessions per day and ad channel; a late visit is added to its own day."""
    counts = (
        read_stream(spark, folders, "sessions")
        .filter(is_paid("medium"))
        .groupBy(F.to_date("visit_date").alias("visit_date"), ad_channel("source").alias("smc"))
        .agg(F.count("visitor_id").alias("visitors_count"))
    )
    return [start_keyed(counts, folders, "daily_paid_visits", DAILY_PAID_SCHEMA, ["visit_date", "smc"])]


def daily_paid_visits(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return changelog.read_current(
        spark, folders.result("daily_paid_visits"), DAILY_PAID_SCHEMA, ["visit_date", "smc"]
    )


# --- touches and attributed leads --------------------------------------------------------

TOUCH_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
    ]
)


def start_last_paid_touch(spark: SparkSession, folders: StreamFolders) -> list[StreamingQuery]:
    """Continuously maintained last paid touch per visitor.

    Each batch stores the touches of its own sessions. The last of a visitor's
    touches is its touch, so a late paid session with a later time replaces it.
    """
    paid = read_stream(spark, folders, "sessions").filter(is_paid("medium")).select(*TOUCH_SCHEMA.fieldNames())
    return [start_combined(paid, folders, "last_paid_touch", TOUCH_SCHEMA, last_paid_touch, last_paid_touch)]


def last_paid_touch_current(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return last_paid_touch(changelog.read_appended(spark, folders.result("last_paid_touch"), TOUCH_SCHEMA))


ATTRIBUTED_SCHEMA = T.StructType(
    [
        *TOUCH_SCHEMA.fields[:2],
        *(T.StructField(tag, T.StringType()) for tag in UTM),
        *(LEADS[name] for name in LEAD_COLUMNS),
    ]
)


def start_attributed_leads(spark: SparkSession, folders: StreamFolders, sessions: DataFrame) -> list[StreamingQuery]:
    """Credit leads as they stream in against the touches of the whole session table.

    The touches are computed once per start and written as a table, so each
    micro-batch joins against stored rows. The leads are kept, too: at a restart
    those received before are credited anew, as sessions that arrived since may
    have moved their touches. Batch folders make each batch land exactly once.
    """
    touches_dir, leads_dir, credited_dir = (folders.result(name) for name in ("_touches_snapshot", "received_leads", "attributed_leads"))
    changelog.replace_rows(last_paid_touch(sessions), touches_dir)

    def credited(leads: DataFrame) -> DataFrame:
        return credit_leads(as_utm(leads.sparkSession.read.schema(TOUCH_SCHEMA).parquet(touches_dir)), leads)

    complete = [n for n in changelog.batch_ids(spark, leads_dir) if changelog.path_exists(spark, f"{leads_dir}/{changelog.BATCH}={n}/_SUCCESS")]
    if complete:
        received = changelog.read_appended(spark, leads_dir, LEADS, complete[-1])
        changelog.replace_appended(credited(received), credited_dir, complete[-1])

    def sink(leads: DataFrame, batch_id: int) -> None:
        changelog.append_rows(leads, leads_dir, batch_id)
        stored = leads.sparkSession.read.schema(LEADS).parquet(f"{leads_dir}/{changelog.BATCH}={batch_id}")
        changelog.append_rows(credited(stored), credited_dir, batch_id)

    query = (
        read_stream(spark, folders, "leads")
        .writeStream.outputMode("append")
        .queryName("clickmart_attributed_leads")
        .foreachBatch(sink)
        .option("checkpointLocation", folders.checkpoint("attributed_leads"))
        .trigger(**folders.trigger)
        .start()
    )
    return [query]


def attributed_leads(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The leads credited so far, repeated rows included."""
    batches = changelog.batch_ids(spark, folders.result("received_leads"))
    return changelog.read_appended(spark, folders.result("attributed_leads"), ATTRIBUTED_SCHEMA, max(batches, default=0))


# --- spend ----------------------------------------------------------------------------------

SPEND_SCHEMA = T.StructType(
    [
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("sum_vk", T.LongType()),
        T.StructField("sum_ya", T.LongType()),
    ]
)
SPEND_KEYS = [*UTM, "day"]


def start_daily_spend(spark: SparkSession, folders: StreamFolders) -> list[StreamingQuery]:
    """Both spend feeds aggregated live per tags and day, side by side."""
    feeds = (
        read_stream(spark, folders, "vk_ads")
        .withColumn("_feed", F.lit("vk"))
        .unionByName(read_stream(spark, folders, "ya_ads").withColumn("_feed", F.lit("yandex")))
    )
    sums = feeds.groupBy(*UTM, F.to_date("campaign_date").alias("day")).agg(
        F.sum(F.when(F.col("_feed") == "vk", F.col("daily_spent"))).alias("sum_vk"),
        F.sum(F.when(F.col("_feed") == "yandex", F.col("daily_spent"))).alias("sum_ya"),
    )
    return [start_keyed(sums, folders, "daily_spend", SPEND_SCHEMA, SPEND_KEYS)]


def daily_spend(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return changelog.read_current(spark, folders.result("daily_spend"), SPEND_SCHEMA, SPEND_KEYS)


# --- campaign mart ------------------------------------------------------------------------

COUNTS_SCHEMA = visitor_totals.COUNTS_SCHEMA
COUNT_KEYS = visitor_totals.COUNT_KEYS
COUNT_VALUES = visitor_totals.COUNT_VALUES


def _visitor_events(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Paid sessions (kind 0) and dated leads of known visitors (kind 1) as one stream."""
    sessions = read_stream(spark, folders, "sessions").filter(is_paid("medium")).select(
        F.lit(0).alias("kind"),
        *TOUCH_SCHEMA.fieldNames(),
        F.lit(None).cast("string").alias("lead_id"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("int").alias("status_id"),
        F.lit(None).cast("long").alias("amount"),
    )
    leads = (
        read_stream(spark, folders, "leads")
        .filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
        .select(
            F.lit(1).alias("kind"),
            "visitor_id",
            F.lit(None).cast("timestamp_ntz").alias("visit_date"),
            F.lit(None).cast("string").alias("source"),
            F.lit(None).cast("string").alias("medium"),
            F.lit(None).cast("string").alias("campaign"),
            "lead_id",
            "created_at",
            "status_id",
            "amount",
        )
    )
    return sessions.unionByName(leads).select(*visitor_totals.EVENT_COLUMNS)


def _mart_tables(folders: StreamFolders) -> dict[str, str]:
    return {
        "touches": folders.result("mart_touches"),
        "leads": folders.result("mart_leads"),
        "counts": folders.result("campaign_counts"),
    }


def _mart_sink(tables: dict[str, str], compact_every: int):
    """foreachBatch sink: revise the affected visitors' touches and the per-key counts."""

    def sink(events: DataFrame, batch_id: int) -> None:
        visitor_totals.apply_batch(events, tables, batch_id, compact_every)

    return sink


def start_campaign_daily(spark: SparkSession, folders: StreamFolders) -> list[StreamingQuery]:
    """Keep the daily campaign mart current while all four inputs stream in.

    Two queries. (1) A micro-batch job over sessions and leads that finds whose
    last paid touch or leads changed, and adds the difference this makes to
    stored per-key counts (``visitor_totals``). (2) The live spend of both feeds.
    The mart is the join of both at read time (``campaign_daily``).
    """
    counts = (
        _visitor_events(spark, folders)
        .writeStream.outputMode("append")
        .queryName("clickmart_campaign_counts")
        .foreachBatch(_mart_sink(_mart_tables(folders), folders.compact_every))
        .option("checkpointLocation", folders.checkpoint("campaign_counts"))
        .trigger(**folders.trigger)
        .start()
    )
    return [counts, *start_daily_spend(spark, folders)]


def campaign_daily(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The current mart: stored counts joined with the live spend of their key."""
    counts = changelog.read_current(spark, folders.result("campaign_counts"), COUNTS_SCHEMA, COUNT_KEYS)
    spend = daily_spend(spark, folders).select(
        *[F.col(c).alias(f"_s_{c}") for c in SPEND_KEYS], "sum_vk", "sum_ya"
    )
    dated = counts.withColumn("visit_date", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")))
    cond = F.col("visit_date") == F.col("_s_day")
    for c in UTM:
        cond = cond & (F.col(c) == F.col(f"_s_{c}"))
    return dated.join(spend, cond, "left").select(
        *UTM,
        "visit_date",
        F.col("visitors").alias("visitors_count"),
        one_feed_cost("sum_vk", "sum_ya").alias("total_cost"),
        F.col("leads").alias("leads_count"),
        F.col("purchases").alias("purchases_count"),
        F.when(F.col("revenue_values") > 0, F.col("revenue")).alias("revenue"),
    )


def start_kpi_summary(spark: SparkSession, folders: StreamFolders) -> list[StreamingQuery]:
    """Everything the live KPIs read: the mart streams and the live visit counts."""
    return [*start_campaign_daily(spark, folders), *start_visits_per_source(spark, folders)]


def kpi_summary(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The 18 KPIs over the current mart and the current visit count."""
    visits = visits_per_source(spark, folders).agg(
        F.coalesce(F.sum("visitors_count"), F.lit(0)).cast("long").alias("all_visits")
    )
    return kpis.kpi_rows(kpis.kpi_totals_from(campaign_daily(spark, folders), visits))


def attributed_leads_job(spark: SparkSession, folders: StreamFolders, data_dir: str) -> DataFrame:
    """Run the lead stream against the whole session table of ``data_dir``."""
    await_all(start_attributed_leads(spark, folders, read_table(spark, data_dir, "sessions")))
    return attributed_leads(spark, folders)
