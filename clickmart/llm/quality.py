"""Scoring the quality of texts with an additive model over simple measures of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.additive_model import AdditiveModel, fit

FEATURES = (
    "size", "upper", "digit", "space", "line", "sentence_mark", "other_mark", "beyond_ascii",
    "word_length", "distinct_words", "words_a_line", "distinct_lines", "marked_words",
)
_CLASSES = 8
_CLASS = np.full(256, 7)  # bytes of characters beyond ASCII
_CLASS[:128] = 6  # other marks and control characters
for _number, _members in enumerate(
    ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:?'\"-()")
):
    _CLASS[[ord(c) for c in _members]] = _number
_LETTERS, _UPPER, _DIGIT, _SPACE, _LINE, _SENTENCE, _OTHER, _BEYOND = range(_CLASSES)


def measure(text: str) -> list[float]:
    """The measures in FEATURES of one whole text; an empty text has 0 for all."""
    data = text.encode("utf-8", "replace")
    if not data:
        return [0.0] * len(FEATURES)
    counts = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=_CLASSES)
    share = counts / len(data)
    letters = counts[_LETTERS] + counts[_UPPER] + counts[_BEYOND]
    words, lines = text.split(), [line for line in text.split("\n") if line]
    return [
        float(np.log(len(data))),
        counts[_UPPER] / max(1, letters),
        share[_DIGIT],
        share[_SPACE],
        share[_LINE],
        share[_SENTENCE],
        share[_OTHER],
        share[_BEYOND],
        letters / max(1, len(words)),
        len(set(words)) / max(1, len(words)) ** 0.9,
        len(words) / max(1, len(lines)),
        len(set(lines)) / max(1, len(lines)),
        counts[_OTHER] / max(1, len(words)),
    ]


def text_features(docs: DataFrame) -> DataFrame:
    """doc_id and the list of measures of every whole text; NULL counts as empty."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([measure(t or "") for t in batch.column(1).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["doc_id", "features"])

    wanted = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return wanted.mapInArrow(features, "doc_id long, features array<double>")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels never train a model."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, *, most_rows: int = 20_000) -> AdditiveModel:
    """Fit the model on at most ``most_rows`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and quality (0 or 1); held-out documents and NULL
    labels are left out. A larger sample changes the tables very little, as each
    has only a few hundred entries. A document with several labels counts once
    for each.

    Only the sample's ids are sent to the documents, so no other text is moved.
    """
    wanted = labels.where(labels["quality"].isNotNull() & ~held_out(labels["doc_id"]))
    sample = (
        wanted.select(labels["doc_id"].cast("long").alias("doc_id"), labels["quality"].alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(most_rows)
    )
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).join(
        F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    rows = text_features(texts).join(F.broadcast(sample), "doc_id").toPandas()
    rows = rows.assign(order=rows["features"].map(tuple)).sort_values(["doc_id", "quality", "order"])
    features = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(features, rows["quality"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document, empty texts too."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([measure(t or "") for t in batch.column(1).to_pylist()], float)
            scores = model.score(features.reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    wanted = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return wanted.mapInArrow(scored, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, *, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([measure(t or "") for t in batch.column(place).to_pylist()], float)
            yield batch.filter(pa.array(model.score(features.reshape(-1, len(FEATURES))) >= least))

    return docs.mapInArrow(keep, docs.schema)
