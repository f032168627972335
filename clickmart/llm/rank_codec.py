"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The library splits a text with a regular expression and merges the bytes of
every match. On long texts that expression can exhaust its stack, so texts over
``LONG_TEXT`` characters are first cut at places where a match always ends: at
white space after another character. A long run of white space is itself one
match (all of it at the end of a text, else all but its last character), which
is encoded apart. The ids equal those of the uncut text.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 20_000
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{1000,}}")
_WORD_END = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")


def safe_pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a text where a match ends; True marks a piece that is one match as a whole."""
    start = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from _cut_at_words(text[start : run.start()])
        yield text[run.start() : end], True
        start = end
    yield from _cut_at_words(text[start:])


def _cut_at_words(text: str) -> Iterator[tuple[str, bool]]:
    start = 0
    while start < len(text):
        cut = _WORD_END.search(text, start + LONG_TEXT)
        end = cut.end() if cut else len(text)
        yield text[start:end], False
        start = end


class RankCodec:
    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._matches = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("one-match", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= LONG_TEXT and not _LONG_SPACE.search(text):
            return self._matches.encode_ordinary(text)
        ids: list[int] = []
        for piece, one_match in safe_pieces(text):
            ids += (self._whole if one_match else self._matches).encode_ordinary(piece)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The raw bytes; ids cut out of a text may begin or end inside a character."""
        return self._matches.decode_bytes(ids)


@lru_cache(maxsize=2)
def rank_codec(rank_file: str, pattern: str = SPLIT_PATTERN) -> RankCodec:
    return RankCodec(rank_file, pattern)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ids of every whole text; NULL counts as empty, with no ids.

    Other columns are ignored, repeated rows stay, an empty table gives an
    empty result. Special-token strings in a text are ordinary text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = rank_codec(rank_file)
        for batch in batches:
            coded = [array("i", codec.encode(text or "")) for text in batch.column(1).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(c) for c in coded])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(c.tobytes() for c in coded), np.int32))
            ids = pa.ListArray.from_arrays(pa.array(offsets), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    wanted = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return wanted.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, ids and the decoded content as raw bytes; NULL ids decode to nothing."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = rank_codec(rank_file)
        for batch in batches:
            # One text's ids at a time become Python numbers, which take ten times their room.
            content = [codec.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(content, pa.binary())], ["doc_id", "ids", "content"])

    wanted = encoded.select("doc_id", "ids")
    return wanted.mapInArrow(decode, "doc_id long, ids array<int>, content binary")
