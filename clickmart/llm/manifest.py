"""A Merkle tree over a dataset, with a proof for each row.

Every source has a tree of its own, and the tops of these trees are the leaves
of one more. So a single hash stands for the whole dataset, and a row can be
checked against it with a few hashes from its proof.

A level of a tree is one aggregation: the position of a node gives its parent
and its slot there, and conditional aggregates spread the children of each
parent into one column per slot. All columns joined and hashed are the parent;
all columns but a child's own are its siblings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.slices import in_slices
from clickmart.llm.storage import stored

FANOUT = 3
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before:string,after:string>>"


def combined(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other; NULLs count as empty."""
    return F.sha2(F.concat(*(F.coalesce(p, F.lit("")) for p in parts)), 256)


def leaf_hash(*values: Column) -> Column:
    """The hash of a row's values, each with its length, so that values can't run into each other."""
    texts = [v.cast("string") for v in values]
    return combined(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path, lowest level first."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256))


def path_hash(path: Column) -> Column:
    """One hash of all siblings on a path, lowest level first and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["before"], at["after"])), ""), 256)


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's place in its tree (from 0, in ``order``) and size, the tree's number of nodes.

    Nodes are numbered within slices of the order, so a tree with a third of all nodes spreads over many tasks.
    """
    cut = in_slices(nodes, "tree", *order, job="manifest")
    earlier = Window.partitionBy("tree").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("tree", "slice").agg(F.count("*").alias("own")).select(
        "tree",
        "slice",
        F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"),
        F.sum("own").over(Window.partitionBy("tree")).alias("size"),
    )
    within = Window.partitionBy("tree", "slice").orderBy(*order)
    numbered = cut.withColumn("nth", F.row_number().over(within)).join(sizes, ["tree", "slice"])
    return numbered.withColumn("place", F.col("before") + F.col("nth") - 1).drop("slice", "nth", "before")


def merkle_levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees above their leaves: tree, place, size, child_0, child_1, ..., node.

    ``leaves`` has tree, place, size, node and further columns, which the
    children keep. A tree ends at the level where its size is 1.
    """
    levels, level = [], leaves
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        own = F.struct(*(c for c in level.columns if c not in ("tree", "place", "size") and not c.startswith("child_")))
        slots = [F.max(F.when(F.col("place") % FANOUT == slot, own)).alias(f"child_{slot}") for slot in range(FANOUT)]
        parents = (
            level.where("size > 1")
            .groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"))
            .agg(*slots)
            .withColumn("node", combined(*(F.col(f"child_{slot}.node") for slot in range(FANOUT))))
        )
        level = stored(parents, "manifest")
        levels.append(level)
        most = -(-most // FANOUT)
    return levels


def _child(slot: int) -> Column:
    """The child in a slot of a parent: its columns as row, its place, and its path upwards."""

    def joined(slots: range) -> Column:
        return F.concat(F.lit(""), *(F.coalesce(F.col(f"child_{s}.node"), F.lit("")) for s in slots))

    siblings = F.struct(joined(range(slot)).alias("before"), joined(range(slot + 1, FANOUT)).alias("after"))
    own = F.struct(
        F.col(f"child_{slot}").alias("row"),
        (F.col("place") * FANOUT + slot).alias("place"),
        F.concat(F.array(siblings), "path").cast(_PATH).alias("path"),
    )
    return F.when(F.col(f"child_{slot}").isNotNull(), own)


def with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with top, the top of their tree, and path, which goes to that top and on by the path in ``above``.

    ``above`` has tree and path. Works downwards: parents hand each child their own path and its siblings.
    """
    lone = leaves.where("size = 1").join(above, "tree").withColumn("top", F.col("node")).drop("place", "size")
    known = None
    for number, level in reversed(list(enumerate(levels))):
        parents = level.where("size = 1").join(above, "tree").withColumn("top", F.col("node"))
        if known is not None:
            parents = parents.unionByName(level.where("size > 1").join(known, ["tree", "place"]))
        children = F.explode(F.array_compact(F.array(*map(_child, range(FANOUT)))))
        known = parents.select("tree", "top", children.alias("child")).select(
            "tree", "top", "child.path", *(["child.place"] if number else ["child.row.*"])
        )
    return lone if known is None else lone.unionByName(known)


def dataset_manifest(docs: DataFrame, *, checked: Column | None = None) -> DataFrame:
    """The proof of each row: doc_id, leaf, subroot, root, path, and found, the leaf of the row as ``checked``.

    ``docs`` has the columns of LEAF_FIELDS; others are ignored. In a source's
    tree the rows ascend by doc_id (NULL first), equal ones by leaf, so repeated
    rows have a place each. Sources ascend by their bytes, NULL first. While a
    level has several nodes, each run of FANOUT of them is hashed into one; the
    last run may be shorter. A lone row is the subroot of its source.

    ``checked`` is the text to compare with the manifest, by default the row's
    own. ``folded(found, path)`` equals root only if it is unchanged. An empty
    table gives an empty result.
    """
    fields = {name: docs[name] for name in LEAF_FIELDS}
    found = leaf_hash(*(fields | {"text": docs["text"] if checked is None else checked}).values())
    tree = F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit(""))  # sorts like source, NULL first
    rows = docs.select(tree.alias("tree"), docs["doc_id"].alias("doc_id"), leaf_hash(*fields.values()).alias("node"), found.alias("found"))
    leaves = stored(placed(stored(rows, "manifest"), "doc_id", "node"), "manifest")
    levels = merkle_levels(leaves)
    subroots = reduce(DataFrame.unionByName, (level.where("size = 1").select("tree", "node") for level in [leaves, *levels]))

    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    sources = stored(placed(sources, "source"), "manifest")
    nothing = sources.select("tree").distinct().withColumn("path", F.array().cast(_PATH))
    upper = stored(with_paths(sources, merkle_levels(sources), nothing), "manifest")
    root = upper.select("top").first()  # the same in every row
    return with_paths(leaves, levels, upper.select(F.col("source").alias("tree"), "path")).select(
        "doc_id",
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(root["top"] if root else None).cast("string").alias("root"),
        "path",
        "found",
    )
