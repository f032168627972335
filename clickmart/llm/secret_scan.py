"""Finding credentials in texts, and masking them.

Each rule is a regular expression. A block of texts gets a trigram index once;
each rule then only runs on the texts whose trigrams allow a match. A rule
without mandatory trigrams runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmart.llm.trigrams import Alternatives, TrigramIndex, required_trigrams


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    @cached_property
    def query(self) -> Alternatives:
        return required_trigrams(self.pattern)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.regex.finditer(text) if m.end(self.group) - m.start(self.group) >= self.least]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
        any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Formats that services give the credentials they issue. A rule whose match can break off after many
# characters starts only where such a run of characters does, so long texts are not scanned again and again.
ISSUED_RULES = (
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = BASE_RULES + ISSUED_RULES


def scan(texts: pa.Array, rules: tuple[SecretRule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """For each text, its (start, end, rule number) in that order of start, then rule."""
    index = TrigramIndex(texts, {t for rule in rules for alternative in rule.query for t in alternative})
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    candidates = [index.candidates(rule.query) for rule in rules]
    for i in np.unique(np.concatenate(candidates)) if candidates else ():
        text = texts[int(i)].as_py() or ""
        for number, (rule, own) in enumerate(zip(rules, candidates)):
            at = np.searchsorted(own, i)
            if at < len(own) and own[at] == i:
                found[i] += [(start, end, number) for start, end in rule.spans(text)]
        found[i].sort(key=lambda span: (span[0], span[2]))
    return found


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Every document with its secrets: doc_id, secrets (kind, start, end in characters, end exclusive).

    Whole texts are scanned; NULL counts as empty, and repeated rows are scanned once each. Kinds overlap freely, while
    matches of one kind do not. Columns other than doc_id and text are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [rule.kind for rule in rules]
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            spans = [[{"kind": kinds[k], "start": a, "end": b} for a, b, k in own] for own in scan(batch.column(1), rules)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(item))], ["doc_id", "secrets"])

    wanted = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return wanted.mapInArrow(find, "doc_id long, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def mask_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The documents with every secret in text replaced by its kind in angle brackets.

    Overlapping secrets become one mask, of the kind that starts first. Texts
    without secrets, NULLs and all other columns stay as they are.
    """
    place = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            found = scan(texts, rules)
            if any(found):
                masked = [_masked(t, own, rules) if own else t for t, own in zip(texts.to_pylist(), found)]
                batch = batch.set_column(place, batch.schema.field(place), pa.array(masked, texts.type))
            yield batch

    return docs.mapInArrow(mask, docs.schema)


def _masked(text: str, spans: list[tuple[int, int, int]], rules: tuple[SecretRule, ...]) -> str:
    parts, done = [], 0
    for start, end, number in spans:
        if start >= done:
            parts += [text[done:start], f"<{rules[number].kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
