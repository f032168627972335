"""Trigram index over a block of texts, to find the few that a regular expression can match.

``required_trigrams`` turns an expression into a Boolean query: alternatives,
each a set of trigrams that a matching text must all contain. Texts and queries
are lower-cased (A-Z), so the query also covers case-insensitive expressions.
"""

from __future__ import annotations

from re import _constants as kind
from re import _parser as parser

import numpy as np
import pyarrow as pa

_MOST_STRINGS = 64
_CHUNK = 1 << 22
Alternatives = frozenset[frozenset[bytes]]
_ANYTHING: Alternatives = frozenset([frozenset()])


def required_trigrams(pattern: str) -> Alternatives:
    """The trigram sets of which a match contains at least one whole; an empty set means any text can match."""
    strings, query = _sequence(parser.parse(pattern))
    return _both(query, _of_strings(strings))


def _of_strings(strings: frozenset[str]) -> Alternatives:
    return _simplest(frozenset(frozenset(s[i : i + 3].encode() for i in range(len(s) - 2)) for s in strings))


def _simplest(query: Alternatives) -> Alternatives:
    """Drop alternatives that a weaker one covers."""
    return frozenset(a for a in query if not any(b < a for b in query))


def _both(a: Alternatives, b: Alternatives) -> Alternatives:
    joined = _simplest(frozenset(x | y for x in a for y in b))
    return joined if len(joined) <= _MOST_STRINGS else min(a, b, key=len)


def _sequence(items) -> tuple[frozenset[str], Alternatives]:
    """Strings that the end of the sequence spells out exactly, and the query of all before them."""
    run, query = frozenset([""]), _ANYTHING
    for item in items:
        strings, inner = _item(item)
        longer = frozenset(a + b for a in run for b in strings) if strings else frozenset()
        if strings and len(longer) <= _MOST_STRINGS:
            run = longer
        else:
            query = _both(_both(query, _of_strings(run)), inner)
            run = frozenset([""])
    return run, query


def _item(item) -> tuple[frozenset[str] | None, Alternatives]:
    """All strings that one part can match, or None and what it requires."""
    op, value = item
    if op is kind.LITERAL and value < 128:
        return frozenset([chr(value).lower()]), _ANYTHING
    if op is kind.AT:
        return frozenset([""]), _ANYTHING
    if op is kind.IN and all(o is kind.LITERAL and v < 128 for o, v in value):
        return frozenset(chr(v).lower() for _, v in value), _ANYTHING
    if op is kind.SUBPATTERN:
        return _whole(value[3])
    if op is kind.BRANCH:
        parts = [_whole(branch) for branch in value[1]]
        if all(strings for strings, _ in parts):
            return frozenset().union(*(strings for strings, _ in parts)), _ANYTHING
        return None, _simplest(frozenset().union(*(_of_strings(s) if s else q for s, q in parts)))
    if op is kind.MAX_REPEAT or op is kind.MIN_REPEAT:
        least, most, inner = value
        strings, query = _whole(inner)
        if strings and most == 1:
            return strings | {""} if least == 0 else strings, _ANYTHING
        if least:
            return None, _of_strings(strings) if strings else query
    return None, _ANYTHING


def _whole(items) -> tuple[frozenset[str] | None, Alternatives]:
    """Like _item, for a nested sequence: exact only if every part of it is."""
    run = frozenset([""])
    for item in items:
        strings, _ = _item(item)
        run = frozenset(a + b for a in run for b in strings) if strings else frozenset()
        if not run or len(run) > _MOST_STRINGS:
            strings, query = _sequence(items)
            return None, _both(query, _of_strings(strings))
    return run, _ANYTHING


class TrigramIndex:
    """Posting lists, from each wanted trigram to the texts of a block that contain it."""

    def __init__(self, texts: pa.Array, trigrams: set[bytes]):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        self.size = len(texts)
        self._postings = {t: np.zeros(0, np.int64) for t in trigrams}
        wanted = sorted(trigrams)
        number = np.zeros(1 << 24, np.uint8 if len(wanted) < 256 else np.uint16)
        for i, (a, b, c) in enumerate(wanted, 1):
            number[a << 16 | b << 8 | c] = i
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + self.size + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        found_texts, found_trigrams = [], []
        for start in range(int(bounds[0]), int(bounds[-1]) - 2, _CHUNK):
            part = data[start : min(start + _CHUNK + 2, bounds[-1])]
            part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.int32)
            numbers = number[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            places = np.flatnonzero(numbers)
            owners = np.searchsorted(bounds, places + start, "right") - 1
            inside = places + start + 3 <= bounds[owners + 1]
            found_texts.append(owners[inside])
            found_trigrams.append(numbers[places[inside]])
        if found_texts:
            pairs = np.unique(np.concatenate(found_trigrams).astype(np.int64) * self.size + np.concatenate(found_texts))
            for i, trigram in enumerate(wanted, 1):
                low, high = np.searchsorted(pairs, [i * self.size, (i + 1) * self.size])
                self._postings[trigram] = pairs[low:high] - i * self.size

    def candidates(self, query: Alternatives) -> np.ndarray:
        """The texts that satisfy a query, ascending: postings intersected per alternative, then united."""
        found = np.zeros(0, np.int64)
        for alternative in query:
            texts = np.arange(self.size)
            for posting in sorted((self._postings[t] for t in alternative), key=len):
                texts = np.intersect1d(texts, posting, assume_unique=True)
            found = np.union1d(found, texts)
        return found
