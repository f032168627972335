"""Packing documents into padded training batches with little padding.

Every document is cut into sequences of at most ``max_length`` tokens. A
histogram of all sequence lengths, which has at most ``max_length`` rows however
large the corpus, decides the padded lengths: dynamic programming finds the
``buckets`` boundaries with the least padding in total. Inside a bucket,
sequences fill batches of at most ``token_budget`` padded tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.encoding import SPACE_RUN
from clickmart.llm.rank_codec import rank_codec
from clickmart.llm.storage import stored


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The padded lengths, ascending, that minimise padding over a length histogram.

    ``lengths`` are ascending and distinct. Fewer lengths than buckets get one
    boundary each; an empty histogram gets none.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # least[j]: least padded size of the first j lengths; the last bucket spans lengths i..j-1.
    least = np.full(n + 1, np.inf)
    least[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        after, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        after[0] = 0
        for j in range(1, n + 1):
            padded = least[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            cut[j] = padded.argmin()
            after[j] = padded[cut[j]]
        least = after
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(cut[j])
    return bounds[::-1]


class TokenCounter:
    """Counts the tokens of texts, encoding each distinct word once while the cache has room.

    A space after a non-space character always starts a new word of the
    vocabulary's split pattern, so the counts of the words between such spaces
    add up to that of the text. Texts with longer runs of space are encoded whole.
    """

    def __init__(self, rank_file: str, cached_words: int = 600_000):
        self._codec = rank_codec(rank_file)
        self._cached_words = cached_words
        self._words: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; NULL counts as empty, with 0 tokens."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(pc.if_else(pa.array(~whole), texts, ""), " ")
        bounds = words.offsets.to_numpy()
        bounds = bounds - bounds[0]
        flat = words.flatten()
        coded = flat.dictionary_encode()
        sizes = self._word_sizes(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        # A text's first word has no space before it.
        firsts = flat.take(pa.array(bounds[:-1])).to_pylist()
        sizes[bounds[:-1]] = [len(self._codec.encode(word)) for word in firsts]
        counts = np.diff(np.concatenate([[0], np.cumsum(sizes)])[bounds])
        for i in np.flatnonzero(whole):
            counts[i] = len(self._codec.encode(texts[int(i)].as_py()))
        return counts

    def _word_sizes(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word with a space before it."""
        cache, sizes = self._words, np.empty(len(words), np.int64)
        for i, word in enumerate(words):
            size = cache.get(word)
            if size is None:
                size = len(self._codec.encode(" " + word))
                if len(cache) < self._cached_words:
                    cache[word] = size
            sizes[i] = size
        return sizes


def token_lengths(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and n_tokens of every whole text; NULL counts as empty, with 0 tokens.

    ``rank_file`` has the vocabulary as byte sequences with their ranks.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(rank_file)
        for batch in batches:
            counts = pa.array(counter.count(batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["doc_id", "n_tokens"])

    wanted = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return wanted.mapInArrow(measure, "doc_id long, n_tokens long")


def pack(
    lengths: DataFrame,
    *,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign every token of every document to a place in a batch.

    ``lengths`` has doc_id and n_tokens. Returns one row per sequence: doc_id,
    part (from 0), start (the sequence's first token within the document),
    n_tokens, padded_length, batch (numbered from 0 within a padded length),
    slot (from 0 within a batch). A document without tokens, or with a NULL
    count, has no sequence. Repeated rows are packed once each. Ranks inside a
    bucket come from slices whose sizes are added up, so no task sorts a whole
    bucket and only the last batch of each bucket can stay partly filled; the
    number of slices is the square root of that of the sequences, which keeps
    both the slices and their list small.
    """
    if token_budget < max_length:
        raise ValueError("token_budget must hold at least one sequence of max_length")
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.col("n_tokens") - 1) / max_length).cast("int")))
    sequences = stored(
        lengths.where("n_tokens > 0")
        .select("doc_id", parts.alias("part"), F.col("n_tokens").alias("_all"))
        .select(
            "doc_id",
            "part",
            (F.col("part").cast("long") * max_length).alias("start"),
            F.least(F.lit(max_length), F.col("_all") - F.col("part") * max_length).cast("int").alias("n_tokens"),
        ),
        "packing",
    )
    histogram = sequences.groupBy("n_tokens").count().orderBy("n_tokens").collect()  # at most max_length rows
    bounds = best_boundaries(
        np.array([r["n_tokens"] for r in histogram], np.int64), np.array([r["count"] for r in histogram]), buckets
    )
    slices = max(1, math.isqrt(sum(r["count"] for r in histogram)))
    padded = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("n_tokens")), 1) if bounds else F.lit(max_length)
    placed = sequences.withColumn("padded_length", padded.cast("int")).withColumn(
        "_slice", F.pmod(F.xxhash64("doc_id", "part"), F.lit(slices)).cast("int")
    )
    sizes = placed.groupBy("padded_length", "_slice").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("padded_length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("padded_length", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("padded_length", "_slice").orderBy(F.xxhash64("doc_id", "part"), "doc_id", "part")
    rank = F.col("_before") + F.row_number().over(within) - 1
    capacity = F.floor(F.lit(token_budget) / F.col("padded_length"))
    return (
        placed.join(offsets, ["padded_length", "_slice"])
        .withColumn("_rank", rank)
        .select(
            "doc_id",
            "part",
            "start",
            "n_tokens",
            "padded_length",
            F.floor(F.col("_rank") / capacity).alias("batch"),
            (F.col("_rank") % capacity).cast("int").alias("slot"),
        )
    )
