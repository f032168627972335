"""Cutting a table into slices of one global order, so that a sweep over it can run in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.storage import stored


def in_slices(rows: DataFrame, *order: str, job: str) -> DataFrame:
    """``rows`` with a column slice (long, from 0): all rows of a slice come before those of the next in ``order``.

    There are as many slices as shuffle partitions, of about equal size; only
    rows equal in all of ``order`` can't be parted. Stored, as another run of the
    same plan may cut elsewhere.
    """
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(rows.repartitionByRange(count, *order).withColumn("slice", F.spark_partition_id().cast("long")), job)
