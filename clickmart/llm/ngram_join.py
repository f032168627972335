"""Self-join of texts on the Jaccard similarity of their word n-grams.

A text's n-grams are the sets of ``WORDS`` consecutive words, split at white
space and lower-cased; a shorter text counts as one n-gram. Two texts are linked
if their sets reach the similarity threshold.

1. Texts with equal sets become one text with a number of copies.
2. MinHash signatures are cut into bands. Texts that share a band are
   candidates, and connected candidates form a group. Only grouped texts,
   usually few, are looked at further.
3. Groups are compared in blocks, so a large group spreads over many tasks. A very
   large group is mostly a chain of texts with little in common; its texts only
   meet those that share a band with them. For each candidate pair the signatures are compared a few values at a time, and
   the pair is dropped once the probability that it reaches the threshold, given
   the matches so far, is below ``DOUBT``. The rest are verified on their exact
   sets. Tasks return sums of links and the components they saw, never pairs.

A pair at the threshold shares no band with a probability below 0.0001; more
similar pairs are missed still more rarely.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.components import connected_components
from clickmart.llm.storage import stored

WORDS = 5
BANDS, BAND_VALUES = 24, 5
COMPARED = 24  # signature values compared in each step
DOUBT = 1e-4
_HASHES = BANDS * BAND_VALUES
_ROWS = 2048

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, _HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, _HASHES, np.uint64)
_WORD_FACTORS = _random.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, BAND_VALUES), np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def ngram_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct 64-bit n-gram hashes of each text, ascending; NULL counts as empty.

    Texts without words have one n-gram, that of no words, so they equal each other.
    """
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    coded = words.flatten().dictionary_encode()
    names = np.array(coded.dictionary.to_pylist(), object)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    hashes[names == ""] = 0
    flat = hashes[coded.indices.to_numpy()]
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = flat[start:end]
        own = own[own != 0]  # leading and trailing white space leaves empty words
        count = max(1, len(own) - WORDS + 1)
        own = np.append(own, np.zeros(max(0, WORDS - len(own)), np.uint64))
        grams = np.zeros(count, np.uint64)
        for place, factor in enumerate(_WORD_FACTORS):
            grams += own[place : place + count] * factor
        sets.append(np.unique(_mixed(grams)))
    return sets


def signature(grams: np.ndarray) -> np.ndarray:
    """The MinHash values of a set: for each hash function, the least value of any member."""
    least = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(grams), _ROWS):
        np.minimum(least, (grams[i : i + _ROWS, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One number per signature and band; equal where all values of the band are."""
    values = signatures.reshape(-1, BANDS, BAND_VALUES)
    return _mixed((values * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)).view(np.int64)


def least_matches(threshold: float, compared: int) -> int:
    """How many of ``compared`` values must match for the threshold to stay plausible.

    With all similarities equally likely beforehand, the probability that the
    similarity reaches the threshold after m matches is that of at most m
    successes in ``compared + 1`` trials.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= DOUBT:
            return m
    return compared


def compare_block(
    doc_ids: np.ndarray, parts: np.ndarray, copies: np.ndarray, texts: pa.Array, threshold: float, band: int | None = None
) -> pd.DataFrame:
    """The links within a block: doc_id, links, root (the smallest doc_id connected to it here).

    If the block has rows of two parts, only pairs across them count. With a
    ``band``, only pairs for which it is the first band that they share count.
    """
    sets = ngram_sets(texts)
    signatures = np.array([signature(s) for s in sets])
    bands = band_keys(signatures)
    _, members = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    sizes, marked = np.diff(bounds), np.zeros(members.max() + 1, bool)
    across = len(np.unique(parts)) > 1
    needed = [(n, least_matches(threshold, n)) for n in range(COMPARED, _HASHES + 1, COMPARED)]
    links, group = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for a in range(len(sets) - 1):
        others = np.arange(a + 1, len(sets))
        if across:
            others = others[parts[a + 1 :] != parts[a]]
        same = bands[others] == bands[a]
        others = others[same.any(axis=1) if band is None else same[:, band] & ~same[:, :band].any(axis=1)]
        matches = np.zeros(len(others), np.int64)
        for n, least in needed:
            step = slice(n - COMPARED, n)
            matches += (signatures[others, step] == signatures[a, step]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        if not len(others):
            continue
        own = members[bounds[a] : bounds[a + 1]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[members[bounds[b] : bounds[b + 1]]]) for b in others])
        marked[own] = False
        linked = others[shared >= threshold * (sizes[a] + sizes[others] - shared) - 1e-9]
        if len(linked):
            links[a] += copies[linked].sum()
            links[linked] += copies[a]
            merged = np.unique(np.append(group[linked], group[a]))
            if len(merged) > 1:
                group[np.isin(group, merged)] = merged[0]
    roots = pd.Series(doc_ids).groupby(group).transform("min")
    return pd.DataFrame({"doc_id": doc_ids, "links": links, "root": roots})[links > 0]


def ngram_classes(docs: DataFrame, *, threshold: float = 0.8, block_rows: int = 1000) -> DataFrame:
    """Each document's class of linked texts: doc_id, class_id, class_size, links.

    ``docs`` needs doc_id and text; rows without doc_id take no part. Repeated rows
    count once, and a doc_id must not have two texts.
    class_id is the smallest doc_id of all documents connected by links, and
    links counts the documents whose similarity to this one reaches the
    threshold, copies included. A document without links is its own class.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).where("doc_id IS NOT NULL")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ngram_sets(batch.column(1))
            digests = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())
            keys = band_keys(np.array([signature(s) for s in sets]).reshape(-1, _HASHES))
            offsets = pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32))
            bands = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), digests, bands], ["doc_id", "digest", "bands"])

    sketches = stored(texts.mapInArrow(sketch, "doc_id long, digest binary, bands array<long>"), "ngram-sketches")
    ids = sketches.select("doc_id", "digest").distinct()
    distinct = stored(ids.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "ngram-distinct")
    firsts = distinct.select(F.col("first").alias("doc_id"), "copies")

    keyed = sketches.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = keyed.join(hubs, "band").where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    grouped = connected_components(candidates)
    members = stored(
        grouped.select(F.col("node").alias("doc_id"), F.col("root").alias("group"))
        .unionByName(grouped.select(F.col("root").alias("doc_id"), F.col("root").alias("group")).distinct()),
        "ngram-groups",
    )

    # A text of a very large group goes to a cell for each band that it has, any other text to that of its group.
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    chained = F.col("size") > BANDS * block_rows
    in_group = members.join(sizes.where(~chained), "group").select("doc_id", F.col("group").alias("cell"), F.lit(-1).alias("band"))
    by_band = (
        sketches.select("doc_id", "bands")
        .join(members.join(sizes.where(chained), "group").select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", F.posexplode("bands").alias("band", "cell"))
        .distinct()
        .select("doc_id", "cell", "band")
    )
    cells = stored(in_group.unionByName(by_band), "ngram-cells")

    # A cell of several blocks is compared block against block; each text goes to every pair with its own part.
    parts = (
        cells.groupBy("cell", "band")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
        .withColumn("parts", F.ceil(F.col("size") / block_rows).cast("int"))
    )
    compared = parts.agg(F.sum(F.col("size") * F.col("parts"))).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    spread = (
        cells.join(parts, ["cell", "band"])
        .select("doc_id", "cell", "band", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .join(firsts, "doc_id")
        .join(texts, "doc_id")
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )
    # A fixed number of tasks, as tasks merged by their bytes would leave most of the comparing to a few.
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), compared // (2 * block_rows))
    spread = spread.repartition(tasks, "cell", "band", "low", "high")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("doc_id")
        if block["low"].iloc[0] != block["high"].iloc[0] and block["part"].nunique() < 2:
            return pd.DataFrame({"doc_id": [], "links": [], "root": []})
        band = int(block["band"].iloc[0])
        return compare_block(
            block["doc_id"].to_numpy(),
            block["part"].to_numpy(),
            block["copies"].to_numpy(),
            pa.array(block["text"], pa.large_string()),
            threshold,
            None if band < 0 else band,
        )

    found = stored(
        spread.groupBy("cell", "band", "low", "high").applyInPandas(compare, "doc_id long, links long, root long"), "ngram-links"
    )
    classes = connected_components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    labelled = (
        firsts.join(found.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            F.col("doc_id").alias("first"),
            "copies",
            F.coalesce("root", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    class_sizes = labelled.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    named = distinct.select("digest", "first").join(labelled.drop("copies"), "first").join(class_sizes, "class_id")
    return ids.join(named, "digest").select("doc_id", "class_id", "class_size", "links")


def drop_near_copies(docs: DataFrame, *, threshold: float = 0.8) -> DataFrame:
    """One document of each class of linked texts, the one with the smallest doc_id; all columns stay.

    Rows without doc_id can't be compared and stay.
    """
    others = ngram_classes(docs, threshold=threshold).where("doc_id != class_id").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(others, docs["doc_id"] == others["_copy_id"], "left_anti")
