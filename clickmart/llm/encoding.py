"""Fast byte-level BPE encoding of whole text columns with a tokenizer file.

A byte-level tokenizer splits a text into words before it merges bytes, and a
space after a non-space character always starts a new word. Texts are cut at
those spaces, each distinct word is encoded once per worker, and the ids of a
text are gathered from its words with numpy. The ids equal those of encoding
the whole text at once.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space before a space belongs to the same word run, so such texts are not cut.
SPACE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "
_JOINED_WORDS = 2000


class TextEncoder:
    """Encodes batches of texts into one flat id array with offsets."""

    def __init__(self, tokenizer_file: str, cached_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        form = json.loads(self._tokenizer.to_str())
        split = form["pre_tokenizer"] or {}
        self._cuts_words = (
            form["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
        )
        size = self._tokenizer.get_vocab_size()
        self._token_bytes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(size)], np.int64)
        self._cached_words = cached_words
        self._words: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order (uint32) and each text's start, plus the end.

        NULL counts as an empty text, which has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self._cuts_words:
            return _joined(self._encode_whole(texts.to_pylist()))
        whole = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
        cut = pc.if_else(pa.array(~whole), texts, "")
        ids, offsets = self._encode_cut(cut)
        if not whole.any():
            return ids, offsets
        parts = np.split(ids, offsets[1:-1])
        for i, own in zip(np.flatnonzero(whole), self._encode_whole(texts.filter(pa.array(whole)).to_pylist())):
            parts[i] = own
        return _joined(parts)

    def _encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _encode_cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.split_pattern(texts, " ")
        bounds = words.offsets.to_numpy()
        flat = words.flatten()
        bounds = bounds - bounds[0]
        # A text's first word has no space before it, so it is looked up apart.
        firsts = flat.take(pa.array(bounds[:-1])).dictionary_encode()
        others = flat.dictionary_encode()
        index = others.indices.to_numpy().astype(np.int64)
        index[bounds[:-1]] = firsts.indices.to_numpy() + len(others.dictionary)
        coded = self._word_ids([" " + w for w in _strings(others.dictionary)])
        coded += self._word_ids(_strings(firsts.dictionary))
        table = np.frombuffer(b"".join(coded), np.uint32)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(sizes) else sizes
        counts = sizes[index]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(starts[index] - ends[:-1], counts) + np.arange(ends[-1])
        return table[places], ends[bounds]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as bytes, from the cache where it has them."""
        cache = self._words
        missing = [w for w in words if w not in cache]
        new: dict[str, bytes] = {}
        joinable = [w for w in missing if w[:1] == " " and len(w) > 1 and not w[-1].isspace()]
        for i in range(0, len(joinable), _JOINED_WORDS):
            part = joinable[i : i + _JOINED_WORDS]
            ids = np.array(self._tokenizer.encode("".join(part), add_special_tokens=False).ids, np.uint32)
            ends = np.searchsorted(
                np.cumsum(self._token_bytes[ids]), np.cumsum([len(w.encode()) for w in part]), side="left"
            )
            raw, start = ids.tobytes(), 0
            for word, end in zip(part, (ends + 1).tolist()):
                new[word] = raw[4 * start : 4 * end]
                start = end
        alone = [w for w in missing if w not in new]
        for word, coded in zip(alone, self._encode_whole(alone)):
            new[word] = coded.tobytes()
        found = [cache[w] if w in cache else new[w] for w in words]
        if len(cache) < self._cached_words:
            cache.update(new)
        return found


def _strings(texts: pa.Array) -> list[str]:
    # By way of numpy, which takes a fraction of the time of to_pylist.
    return texts.to_numpy(zero_copy_only=False).tolist()


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return (np.concatenate(parts) if parts else np.zeros(0)).astype(np.uint32), offsets


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker and file, so its word cache lasts across batches."""
    return TextEncoder(tokenizer_file)
