"""Exact deduplication of whole texts.

Two texts are equal when they are identical after lower-casing A-Z. Copies are
combined in three steps, each keyed by the digest and the full text, so equal
digests alone never merge two texts:

1. every task merges the copies among its own rows,
2. the rest meet by digest, text and salt, so one text with a third of all rows
   still spreads over many tasks,
3. the few salt winners of each text are combined.

Only then does each document look up its group. A digest that proved to stand
for one text is enough for that; documents under a digest shared by different
texts look theirs up by text as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased and other characters as they are; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_groups(docs: DataFrame, *, salts: int = 16, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each document's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs doc_id and text; other columns are ignored. The largest
    doc_id of a group stays. A row without doc_id stays only if no copy has
    one; rows repeated with the same doc_id count each and stay together. An
    empty table gives an empty result.
    """
    content = normalized(docs["text"])
    texts = docs.select(docs["doc_id"].alias("doc_id"), content.alias("content"), digest(content).alias("digest"))
    salted = (
        texts.groupBy("digest", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
    )
    winners = salted.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    by_digest = stored(
        winners.groupBy("digest").agg(
            F.count("*").alias("contents"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
        ),
        "exact-dedup",
    )
    clear = by_digest.where("contents = 1").drop("contents")
    # Inner joins of two plain exchanges: adaptive execution splits a text with very many copies.
    groups = texts.drop("content").join(clear, "digest")
    shared = by_digest.where("contents > 1").select("digest")
    if not shared.isEmpty():
        own_winners = winners.join(shared, "digest", "left_semi")
        unclear = texts.join(shared, "digest", "left_semi").join(own_winners, ["digest", "content"])
        groups = groups.unionByName(unclear.drop("content"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without the rows whose text a kept row repeats; all columns stay."""
    kept = exact_groups(docs).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
