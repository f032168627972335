"""The trie of conversations that start with the same turns.

Every distinct beginning of a conversation is a node, so the trie shows how many
conversations share it and what a cache of shared beginnings would save.

Conversations are sorted by the digests of their turns, which brings equal
beginnings together, and cut into slices. In each slice, neighbours are joined in
descending order of the number of turns that they share. Joining two components
creates a branching node at that depth, or extends the one already there; the
nodes between a branching node and its child have only one child each.

Nodes on the border of a slice may go on in the next one. Their counts are such
that they add up: what both sides have is counted on the first only. So only the
nodes on the borders, at most two paths a slice, have to be merged across slices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.slices import in_slices
from clickmart.llm.storage import stored

_DIGEST = 16  # bytes a turn
_NODES = pa.schema(
    [("prefix", pa.binary()), ("parent_prefix", pa.binary())]
    + [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "end_id", "n_ends")]
)


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two sequences of digests start with in common; -1 if there is no such sequence."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // _DIGEST
    differs = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differs.argmax()) // _DIGEST


def _prefix_digests(turns: bytes, most: int) -> list[bytes]:
    """The digests of the first 0, 1, ... ``most`` turns."""
    running = hashlib.blake2b(digest_size=_DIGEST)
    found = [running.digest()] if most >= 0 else []
    for at in range(0, most * _DIGEST, _DIGEST):
        running.update(turns[at : at + _DIGEST])
        found.append(running.digest())
    return found


class _Forest:
    """The branching nodes over sorted, distinct sequences; nodes below ``len(keys)`` are where these end."""

    def __init__(self, keys: list[bytes], ends: list[int], copies: list[int], spent: list[np.ndarray], before: int, after: int):
        self.before, self.after = before, after  # turns shared with the neighbouring slices
        self.spent = spent  # bytes of the first 0, 1, ... turns of each sequence
        count = len(keys)
        shared = [shared_turns(a, b) for a, b in zip(keys, keys[1:])]
        self.depth = [len(key) // _DIGEST for key in keys]
        self.first, self.last = list(range(count)), list(range(count))
        self.members, self.least = list(copies), list(ends)
        self.leaves = [int(deeper < own) for deeper, own in zip([*shared, after], self.depth)]
        self.children, self.saved, self.parent = [0] * count, [0] * count, [-1] * count

        component, top = list(range(count)), list(range(count))

        def find(i: int) -> int:
            while component[i] != i:
                component[i] = component[component[i]]
                i = component[i]
            return i

        for i in np.argsort(-np.array(shared, np.int64), kind="stable").tolist():
            left, right = find(i), find(i + 1)
            top[left] = self._branch(top[left], shared[i])
            self._attach(top[right], top[left])
            component[right] = left
        self.root = self._branch(top[find(0)], 0)

    def _branch(self, node: int, depth: int) -> int:
        """The node of this depth above ``node``, or itself if it has that depth."""
        if self.depth[node] == depth:
            return node
        for values, start in (
            (self.depth, depth), (self.first, self.first[node]), (self.last, self.last[node]), (self.members, 0),
            (self.least, self.least[node]), (self.leaves, 0), (self.children, 0), (self.saved, 0), (self.parent, -1),
        ):
            values.append(start)
        self._attach(node, len(self.depth) - 1)
        return len(self.depth) - 1

    def seen(self, node: int) -> int:
        """Down to which depth the path to a node is also in the slice before."""
        return max(self.before, 0) if self.first[node] == 0 else 0

    def _attach(self, node: int, above: int) -> None:
        self.parent[node] = above
        self.last[above] = max(self.last[above], self.last[node])
        self.members[above] += self.members[node]
        self.least[above] = min(self.least[above], self.least[node])
        self.leaves[above] += self.leaves[node]
        self.children[above] += self.depth[above] >= self.seen(node)
        self.saved[above] += self.saved[node] + int(self.saved_on_path(node, np.array([self.depth[above] + 1]))[0])

    def saved_on_path(self, node: int, depths: np.ndarray) -> np.ndarray:
        """Bytes saved from each depth down to a node: those of all members but for one, which the first slice counts."""
        spent, end = self.spent[self.first[node]], self.depth[node]
        new = spent[end] - spent[np.minimum(end, np.maximum(depths - 1, self.seen(node)))]
        return self.members[node] * (spent[end] - spent[depths - 1]) - new


def slice_nodes(sequences: pa.Table, before: bytes | None, after: bytes | None) -> pa.Table:
    """The nodes of all depths over a slice's sequences: key, sizes, end_id, n_ends.

    ``before`` and ``after`` are the neighbouring slices' last and first keys. A
    node that one of these shares has its prefix set, and its counts are parts.
    """
    sequences = sequences.sort_by("key")
    keys, ends, copies = (sequences[name].to_pylist() for name in ("key", "end_id", "n_ends"))
    spent = [np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]) for sizes in sequences["sizes"].to_pylist()]
    forest = _Forest(keys, ends, copies, spent, shared_turns(before, keys[0]), shared_turns(keys[-1], after))
    first, last = _prefix_digests(keys[0], forest.before), _prefix_digests(keys[-1], forest.after)

    def prefixes(node: int, depths: np.ndarray) -> list[bytes | None]:
        on_first, on_last = forest.first[node] == 0, forest.last[node] == len(keys) - 1
        if not (on_first and first or on_last and last):
            return [None] * len(depths)
        return [
            first[d] if on_first and d < len(first) else last[d] if on_last and d < len(last) else None for d in depths.tolist()
        ]

    columns: dict[str, list] = {name: [] for name in _NODES.names}
    for node, above in enumerate(forest.parent):
        end = forest.depth[node]
        depths = np.arange(end, forest.depth[above] if above >= 0 else -1, -1)
        own, rest = len(depths), len(depths) - 1
        same = prefixes(node, depths)
        columns["prefix"] += same
        columns["parent_prefix"] += same[1:] + (prefixes(above, depths[-1:] - 1) if above >= 0 else [None])
        columns["conv_id"] += [forest.least[node]] * own
        columns["depth"] += depths.tolist()
        columns["parent_conv_id"] += [forest.least[node]] * rest + [forest.least[above] if above >= 0 else None]
        columns["n_convs"] += [forest.members[node]] * own
        columns["n_children"] += [forest.children[node], *(depths[1:] >= forest.seen(node)).astype(int).tolist()]
        columns["n_leaves"] += [forest.leaves[node]] * own
        paid = forest.saved_on_path(node, depths).tolist() if end else [0]
        columns["saved_bytes"] += [forest.saved[node] + p for p in paid]
        columns["end_id"] += [ends[node] if node < len(keys) else None] + [None] * rest
        columns["n_ends"] += [copies[node] if node < len(keys) else 0] + [0] * rest
    return pa.table(columns, _NODES)


def turn_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation as one row: conv_id, key (the digests of its turns in order) and sizes (bytes of their texts)."""
    role, text = (F.coalesce(turns[name], F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _DIGEST)
    steps = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"),
        F.struct(turns["turn"].alias("turn"), role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("step"),
    )
    return (
        steps.unionByName(conversations.select(conversations["conv_id"].cast("long").alias("conv_id")), True)
        .where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("key"), F.col("steps.size").alias("sizes"))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which node each conversation ends at.

    ``turns`` has conv_id, turn, role and text. A conversation is its turns in
    order of turn (NULL first), then role, then a digest of the text; repeated
    rows are turns of their own. A NULL role or text counts as empty, and rows
    without conv_id are left out. Conversations named only in ``conversations``
    have no turns and end at the root. Without any conversation there is no node.

    Nodes: conv_id, the smallest member; depth; parent_conv_id (NULL for the
    root); n_convs, the members; n_children; n_leaves, the childless nodes in its
    subtree; saved_bytes, the text that its subtree stores once instead of once
    per member; end_id, the smallest conversation that ends here, or NULL; n_ends,
    how many do. The second table has conv_id and end_id.

    One task gathers the digests of a conversation, 16 bytes a turn, but no texts.
    """
    sequences = stored(turn_sequences(turns, turns if conversations is None else conversations), "prefix-trie")
    distinct = sequences.groupBy("key").agg(
        F.min("conv_id").alias("end_id"), F.count("*").alias("n_ends"), F.first("sizes").alias("sizes")
    )
    cut = in_slices(distinct, "key", job="prefix-trie")
    by_slice = Window.orderBy("slice")  # one row a slice
    borders = cut.groupBy("slice").agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "slice", F.lag("last").over(by_slice).alias("before"), F.lead("first").over(by_slice).alias("after")
    )

    def nodes(own: pa.Table, border: pa.Table) -> pa.Table:
        return slice_nodes(own, border["before"][0].as_py(), border["after"][0].as_py())

    schema = ", ".join(f"{field.name} {'binary' if field.type == pa.binary() else 'long'}" for field in _NODES)
    found = stored(cut.groupBy("slice").cogroup(borders.groupBy("slice")).applyInArrow(nodes, schema), "prefix-trie")
    inner = found.where("prefix IS NULL")
    merged = stored(
        found.where("prefix IS NOT NULL").groupBy("prefix").agg(
            *(F.max(c).alias(c) for c in ("parent_prefix", "depth", "end_id")),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes", "n_ends")),
        ),
        "prefix-trie",
    )
    columns = [name for name in _NODES.names if "prefix" not in name]
    parents = merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id"))
    under_merged = inner.where("parent_prefix IS NOT NULL").drop("parent_conv_id").unionByName(merged).join(parents, "parent_prefix")
    root = merged.where("parent_prefix IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    ready = inner.where("parent_prefix IS NULL")
    members = sequences.join(cut.select("key", "end_id"), "key").select("conv_id", "end_id")
    return ready.select(columns).unionByName(under_merged.select(columns)).unionByName(root.select(columns)), members


def id_list_digests(members: DataFrame) -> DataFrame:
    """The SHA-256 of each node's ending conversations, their ids ascending and joined by commas: end_id, digest.

    One task reads the ids of a node in order, without ever holding them all.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, done = None, hashlib.sha256(), []
        for batch in batches:
            ends, convs = (column.to_numpy() for column in batch.columns)
            starts = np.flatnonzero(np.diff(ends, prepend=ends[:1] - 1))
            for start, stop in zip(starts, [*starts[1:], len(ends)]):
                if ends[start] != node:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = int(ends[start]), hashlib.sha256()
                else:
                    running.update(b",")
                running.update(",".join(map(str, convs[start:stop].tolist())).encode())
            yield pa.RecordBatch.from_pylist([{"end_id": n, "digest": d} for n, d in done], schema)
            done = []
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"end_id": node, "digest": running.hexdigest()}], schema)

    schema = pa.schema([("end_id", pa.int64()), ("digest", pa.string())])
    ordered = members.select("end_id", "conv_id").repartition("end_id").sortWithinPartitions("end_id", "conv_id")
    return ordered.mapInArrow(digests, "end_id long, digest string")
