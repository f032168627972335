"""Operators that sweep over slices of a sorted table, against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickmart.llm import jobs, manifest, prefix_trie, url_rules

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.Example.com", "/en/", "allow"),
    ("example.com", "/en/a/b/", "allow"),
    ("a.b.c", None, "block"),
    ("c", "/en/", "allow"),
    ("c", "/en/", "block"),
    (None, "/", "block"),
    ("é.net", "/ü", "block"),
]
URLS = [
    "http://example.com/en/x", "https://WWW.example.com/en/x?q=/", "http://www.example.com/en/a/b/c", "http://badexample.com/en/",
    "http://example.com", "http://example.com?x#/en/", "http://example.com/en", "mailto:a@example.com", "", None, "://", "http:///en/",
    "http://x.a.b.c/en/1", "http://a.b.c", "http://b.c/en/", "http://b.c/fr/", "http://c/en/#://c/fr", "http://É.net/ü", "http://é.net/üa\nb",
    "http://com./", "http://" + "a." * 3000 + "example.com/en/" + "a/b/" * 3000, "ftp://example.com/\x7f\U0010ffff", "http://example.com/en/a/b/",
]


def judged(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fitting = [
        (len(name + (start or "")), len(name), name.lower() + (start or ""), verdict)
        for name, start, verdict in RULES
        if name and ("." + host).endswith("." + name.lower()) and path.startswith(start or "")
    ]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "keep")))


@pytest.mark.parametrize("slices", ["1", "7"])
def test_url_rules_equal_trying_every_rule(spark, slices):
    rows = [(i if i % 5 else None, url, "x") for i, url in enumerate(URLS * 3)] + [(0, URLS[0], "x")] * 50
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", slices)
        rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
        found = url_rules.judge_urls(pages, rules, default="keep").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=repr) == sorted(((i, *judged(url)) for i, url, _ in rows), key=repr)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hashed_up(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of one tree, and each leaf's siblings before and after it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            start = place - place % 3
            path.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 3])))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        places = [place // 3 for place in places]
    return nodes[0], paths


def test_manifest_equals_plain_trees(spark):
    sizes = {None: 1, "": 4, "a": 28, "é": 9, "z": 3, "b": 1}
    rows = [(i, s, None if i % 3 else "de", i % 4 or None, f"text\n{i}" if i % 7 else None, 1) for s, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None, None, "", 1), (3, "a", "x", 0, "long " * 50_000, 1)] + [rows[9]] * 3
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, node int").repartition(4)

    def leaf(row: tuple) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        trees[source].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
    tops = {source: hashed_up([leaf(row) for row in trees[source]]) for source in order}
    root, above = hashed_up([tops[source][0] for source in order])
    expected = [
        (row[0], leaf(row), tops[source][0], root, digest(*(b + a for b, a in path + up)))
        for source, up in zip(order, above)
        for row, path in zip(trees[source], tops[source][1])
    ]

    proofs = manifest.dataset_manifest(docs, checked=F.when(F.col("doc_id") == 3, "other").otherwise(F.col("text")))
    found = proofs.select(
        "doc_id", "leaf", "subroot", "root", manifest.path_hash(F.col("path")).alias("proof"), manifest.folded(F.col("found"), F.col("path")).alias("folded")
    ).collect()
    assert sorted((tuple(r)[:5] for r in found), key=repr) == sorted(expected, key=repr)
    assert all((r.folded == r.root) == (r.doc_id != 3) for r in found)
    assert manifest.dataset_manifest(docs.limit(0)).count() == 0
    assert [r.path for r in manifest.dataset_manifest(docs.where("source = 'b'")).collect()] == [[]]


def beginnings(chats: dict[int, list]) -> list[tuple]:
    """The trie's nodes from a list of all beginnings."""
    members, children = {}, {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    return [
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])), leaves[node],
            saved[node], digest(",".join(map(str, sorted(c for c in convs if len(chats[c]) == len(node))))),
        )
        for node, convs in members.items()
    ]


@pytest.mark.parametrize("slices", ["1", "3", "40"])
def test_prefix_trie_equals_listing_all_beginnings(spark, slices):
    pick = random.Random(5)
    texts = ["", "a", "é", "long " * 2000]
    chats = {i: [(pick.choice(["user", ""]), pick.choice(texts)) for _ in range(pick.randrange(7))] for i in range(-3, 150)}
    chats |= {i: [("user", "same")] * 3 for i in range(200, 300)} | {300: [("user", "same")] * 500, 301: [("user", "same")] * 499 + [("", "")]}
    rows = [(c, t or None, role or None, text or None, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", slices)
        found = jobs.shared_beginnings(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=repr) == sorted(beginnings(chats), key=repr)


def test_prefix_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, members = prefix_trie.prefix_trie(turns)
    assert nodes.count() == members.count() == 0
    nodes, _ = prefix_trie.prefix_trie(turns, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_leaves, r.n_ends) for r in nodes.collect()] == [(2, 0, None, 2, 1, 2)]
