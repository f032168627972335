"""Text tables and files in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from clickmart.sources.sinks import fresh_output_dir
from clickmart.sources.tables import table_path


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def tables_dropped_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside this block when it ends.

    For steps whose result has been written elsewhere by then.
    """
    before = _made.set([])
    try:
        yield
    finally:
        made = _made.get()
        _made.reset(before)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Cuts the lineage: later steps start from files that every executor can
    read, so a lost executor costs no recomputation of what came before.
    """
    path = fresh_output_dir(df.sparkSession, job)
    if _made.get() is not None:
        _made.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder's URI and the folder's path on it.

    Works in any executor for local or mounted paths, HDFS and object stores.
    """
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)
