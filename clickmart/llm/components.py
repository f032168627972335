"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected to: node, root.

    ``edges`` has columns a and b, in any direction, repeats and loops allowed.
    Roots are left out, as are nodes without links. Each pass points the larger
    neighbours of a node, then the smaller ones, at the smallest of them. The
    number of edges never grows, and passes grow with the logarithm of a
    component's diameter. A node with very many neighbours only meets them in
    joins that adaptive execution can split.
    """
    kept = stored(_downward(edges.select("a", "b")), "components")
    before = None
    while (now := _fingerprint(kept)) != before:
        before = now
        kept = stored(_point_smaller(_point_larger(kept)), "components")
    return kept.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node a to its smaller node b."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Add the least neighbour of node a to each edge.

    Matching NULL-safely makes the join shuffle both sides itself instead of
    reusing the partitioning of the aggregation, and only such a join lets
    adaptive execution split a node with very many neighbours.
    """
    return edges.join(least.withColumnRenamed("a", "node"), F.col("a").eqNullSafe(F.col("node"))).drop("node")


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _downward(_with_least(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("least").alias("b")))


def _point_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = _with_least(edges, least).where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(others.unionByName(least.select("a", F.col("least").alias("b"))))
