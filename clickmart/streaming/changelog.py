"""Keyed result tables that streaming jobs keep current.

Each micro-batch writes only the keys it changed, as one folder
``<table>/batch_id=<n>``; a row may be a tombstone (``_deleted``) for a key
that vanished. Readers keep, per key, the row of the latest batch. Writing a
batch folder with overwrite makes a replayed batch (after a restart) land on
the same folder, so every batch applies exactly once.

Every ``compact_every`` batches the live rows are also stored whole as a
snapshot ``<table>/_snapshots/upto=<n>``. Readers start from the latest
complete snapshot and read only the batch folders after it, so reading cost
follows the live table and the recent batches, not the job's whole history.
Batch folders are kept, so a snapshot that is missing or half written only
makes readers fall back to an earlier one.

A large table can have a column ``part``, a hash of its key, which becomes a
folder level. A batch that filters its reads on the parts of its own keys
(``parts_of``) then opens only their files.

Where rows of one key can be combined in any order and grouping (a sum, a latest
visit), an append-only table does with less: each batch appends what its own rows
come to, and readers combine the batches. No batch then reads earlier rows, and
no state is held between batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
DELETED = "_deleted"
SNAPSHOTS = "_snapshots"
DEFAULT_COMPACT_EVERY = 20
PART = "part"
PARTS = 32
PART_FIELD = T.StructField(PART, T.IntegerType())


def with_part(rows: DataFrame, key: str) -> DataFrame:
    """The rows with the part that their key belongs to."""
    return rows.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))


def parts_of(keys: DataFrame, key: str) -> list[int]:
    """The parts that hold any of these keys, at most ``PARTS`` numbers."""
    return sorted(r[PART] for r in with_part(keys, key).select(PART).distinct().collect())


def replace_rows(rows: DataFrame, path: str) -> None:
    """Replace a folder, with a level of part folders if the rows have a part."""
    if PART in rows.columns:
        rows.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(path, compression="zstd")
    else:
        rows.write.mode("overwrite").parquet(path, compression="zstd")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _numbered_children(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers n of the sub-folders named ``<prefix><n>`` (one listing, not recursive)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            found.append(int(name[len(prefix):]))
    return sorted(found)


def batch_ids(spark: SparkSession, table_dir: str) -> list[int]:
    """The batch numbers stored under a table folder, ascending."""
    return _numbered_children(spark, table_dir, f"{BATCH}=")


def _table(table_dir: str) -> str:
    return table_dir.rstrip("/")


def _snapshot_path(table_dir: str, upto: int) -> str:
    return f"{_table(table_dir)}/{SNAPSHOTS}/upto={upto}"


def append_rows(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store one batch of an append-only table; a replayed batch replaces its own folder."""
    replace_rows(rows, f"{_table(table_dir)}/{BATCH}={batch_id}")


def read_appended(spark: SparkSession, table_dir: str, schema: T.StructType, upto_batch: int | None = None) -> DataFrame:
    """All rows of an append-only table, or those up to a batch: its latest snapshot and the batches after it."""
    snapshot = _latest_snapshot(spark, table_dir, None if upto_batch is None else upto_batch + 1)
    batches = [
        f"{_table(table_dir)}/{BATCH}={n}"
        for n in batch_ids(spark, table_dir)
        if (upto_batch is None or n <= upto_batch) and (snapshot is None or n > snapshot)
    ]
    parts = [] if snapshot is None else [spark.read.schema(schema).parquet(_snapshot_path(table_dir, snapshot))]
    if batches:
        parts.append(spark.read.schema(schema).option("basePath", _table(table_dir)).parquet(*batches))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, (part.select(*schema.fieldNames()) for part in parts))


def compact_appended(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    batch_id: int,
    every: int = DEFAULT_COMPACT_EVERY,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Store the rows of an append-only table, combined if they can be, as one snapshot every ``every`` batches."""
    if every <= 0 or batch_id <= 0 or batch_id % every:
        return
    # Read below this batch's snapshot, so that a replay never reads the folder it rewrites.
    before = read_appended(spark, table_dir, schema, batch_id - 1)
    latest = spark.read.schema(schema).parquet(f"{_table(table_dir)}/{BATCH}={batch_id}")
    rows = before.unionByName(latest)
    replace_rows(combine(rows) if combine else rows.hint("rebalance"), _snapshot_path(table_dir, batch_id))


def replace_appended(rows: DataFrame, table_dir: str, upto_batch: int) -> None:
    """Let ``rows`` stand for all batches of an append-only table up to ``upto_batch``."""
    replace_rows(rows, _snapshot_path(table_dir, upto_batch))


def write_changes(changes: DataFrame, table_dir: str, batch_id: int, deleted: Column | None = None) -> None:
    """Store the changed rows of one batch (with an optional tombstone flag)."""
    flag = deleted if deleted is not None else F.lit(False)
    replace_rows(changes.withColumn(DELETED, flag), f"{_table(table_dir)}/{BATCH}={batch_id}")


def _latest_snapshot(spark: SparkSession, table_dir: str, below: int | None) -> int | None:
    """The newest complete snapshot numbered below ``below`` (any when None)."""
    for upto in reversed(_numbered_children(spark, f"{_table(table_dir)}/{SNAPSHOTS}", "upto=")):
        if below is not None and upto >= below:
            continue
        if path_exists(spark, f"{_snapshot_path(table_dir, upto)}/_SUCCESS"):
            return upto
    return None


def _live_rows(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    keys: list[str],
    upto_batch: int | None,
    snapshot_below: int | None,
    where: Column | None = None,
) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(DELETED, T.BooleanType()), T.StructField(BATCH, T.LongType())])
    snapshot = _latest_snapshot(spark, table_dir, snapshot_below)
    batches = [
        n
        for n in batch_ids(spark, table_dir)
        if (snapshot is None or n > snapshot) and (upto_batch is None or n <= upto_batch)
    ]
    parts = []
    if snapshot is not None:
        parts.append(
            spark.read.schema(schema)
            .parquet(_snapshot_path(table_dir, snapshot))
            .select(*schema.fieldNames(), F.lit(False).alias(DELETED), F.lit(snapshot).cast("long").alias(BATCH))
        )
    if batches:
        paths = [f"{_table(table_dir)}/{BATCH}={n}" for n in batches]
        parts.append(spark.read.schema(full).option("basePath", _table(table_dir)).parquet(*paths))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    if where is not None:
        rows = rows.filter(where)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, DELETED), BATCH).alias("_row"))
    live = latest.filter(~F.col(f"_row.{DELETED}"))
    return live.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values]).select(*schema.fieldNames())


def read_current(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    keys: list[str],
    upto_batch: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The live rows: per key (NULLs forming keys) the latest batch's row, tombstones dropped.

    ``upto_batch`` ignores later batches, which lets a replayed batch rebuild
    its input state from the batches before it. ``where`` is a condition on keys
    or on part.
    """
    below = None if upto_batch is None else upto_batch + 1
    return _live_rows(spark, table_dir, schema, keys, upto_batch, below, where)


def compact(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    keys: list[str],
    batch_id: int,
    every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Store the live rows up to ``batch_id`` as a snapshot when ``batch_id`` is a multiple of ``every``.

    The snapshot is built from earlier snapshots and batches only, so a
    replayed batch rebuilds the same snapshot.
    """
    if every <= 0 or batch_id <= 0 or batch_id % every:
        return
    live = _live_rows(spark, table_dir, schema, keys, batch_id, batch_id)
    replace_rows(live, _snapshot_path(table_dir, batch_id))
