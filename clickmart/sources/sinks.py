"""Publishing results: temp views, stored tables and CSV exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmart.session import work_dir


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view, replacing any earlier view of that name.

    A view re-reads its inputs on each query, from the files listed when it was
    published or last refreshed; ``refresh_views`` makes it see files added
    later. Republishing is always safe, unlike a bare CREATE.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_sql_views(spark: SparkSession, views: dict[str, str], tables: dict[str, str]) -> None:
    """Publish session views from SQL text over stored tables, replacing earlier ones of their names.

    ``tables`` maps the placeholders in the text to Parquet folders. Each query of
    such a view lists these anew, so it sees files added since.
    """
    places = {name: f"parquet.`{path.replace('`', '``')}`" for name, path in tables.items()}
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {text.format(**places)}")


def refresh_views(spark: SparkSession, *names: str) -> None:
    """List the input files of published views anew, so that their next queries see added files."""
    for name in names:
        spark.catalog.refreshTable(name)


def store_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Drop and recreate table ``name`` at ``location`` from ``df``, then read it back."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSS",
) -> str:
    """Write ``df`` in its row order as one CSV file with a header at ``path``.

    NULL becomes an empty field while an empty string stays quoted (""), text
    is written untrimmed, and wall-clock times use ``timestamp_format``. Meant
    for report-sized results: all rows pass through one writer task.
    """
    parts = f"{path}.parts-{uuid.uuid4().hex}"
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", timestamp_format)
        .option("encoding", "UTF-8")
        .csv(parts)
    )
    _move_single_part(df.sparkSession, parts, path)
    return path


def _move_single_part(spark: SparkSession, parts_dir: str, target: str) -> None:
    """Copy the one part file of ``parts_dir`` to ``target`` and remove the parts.

    Uses the Hadoop file system of the target path, so it works the same on a
    local disk and on shared cluster storage.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(parts_dir)
    fs = src_dir.getFileSystem(conf)
    part_files = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(part_files) != 1:
        raise RuntimeError(f"expected one part file in {parts_dir}, found {len(part_files)}")
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part_files[0], fs, dst, False, True, conf):
        raise RuntimeError(f"could not copy {part_files[0]} to {target}")
    fs.delete(src_dir, True)


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the session's shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/clickmart/{job}/{uuid.uuid4().hex}"
