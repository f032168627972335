"""As-of joins: for each row, the latest state of its key at or before the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.session import work_dir


def latest_before(points: DataFrame, states: DataFrame, key: str, slices: int | None = None) -> DataFrame:
    """``points`` with state, the last one of their key with ``at`` at or before theirs; NULL if there is none.

    ``points`` has the key, at and any other columns. ``states`` has the key, at
    and state, a struct; of states at one time the greatest counts. NULL keys and
    times never match.

    Points and states are sorted by key and time together and cut into slices, so
    a key with a third of all rows spreads over many tasks. Within a slice the last
    state is carried along; the first key of a slice may need the last state of the
    slices before it.
    """
    spark = points.sparkSession
    own = [c for c in points.columns if c not in (key, "at")]
    known = F.col(key).isNotNull() & F.col("at").isNotNull()
    events = (
        states.filter(known).select(key, "at", F.lit(0).alias("_point"), "state")
        .unionByName(points.filter(known).select(key, "at", F.lit(1).alias("_point"), *own), allowMissingColumns=True)
    )
    order = ["at", "_point", "state"]
    work_dir(spark)
    # Range bounds are sampled anew in every run, so all uses below must see one set of slices.
    cut = (
        events.repartitionByRange(slices or int(spark.conf.get("spark.sql.shuffle.partitions")), key, *order, *own)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_slices = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        cut.groupBy(key, "_slice")
        .agg(F.max_by("state", F.when(F.col("_point") == 0, F.struct("at", "state"))).alias("_last"))
        .select(F.col(key).alias("_key"), F.col("_slice").alias("_in"), F.last("_last", ignorenulls=True).over(earlier_slices).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    found = (
        cut.withColumn("_own", F.last("state", ignorenulls=True).over(in_slice))
        .filter(F.col("_point") == 1)
        # Only the first key of a slice can have gone on from an earlier one, so this side has at most one row a slice.
        .join(F.broadcast(carried), (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_in")), "left")
        .select(key, "at", *own, F.coalesce("_own", "_carried").alias("state"))
    )
    unknown = points.filter(~known).select(key, "at", *own, F.lit(None).cast(states.schema["state"].dataType).alias("state"))
    return found.unionByName(unknown)
