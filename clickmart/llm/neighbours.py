"""Approximate nearest neighbours by largest inner product.

Vectors are projected to a few dimensions with Gaussian (2-stable) weights. The
squared distance of two projected vectors, divided by that of the originals,
then follows a chi-square distribution. So once a query has ``k`` neighbours,
any vector whose projection is farther away than the ``k``-th distance times a
chi-square quantile is nearer with small probability only, and the search stops.

A kd-tree over the projections deals the vectors into cells, and each cell's
block has a kd-tree of its own. A query first searches its own cell, which gives
it a ``k``-th distance, and then only the cells that this distance can't rule
out. One extra coordinate gives all vectors equal length, so that the largest
inner product is the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

DIMENSIONS = 8
LEAF_ROWS = 128


def chi_square_quantile(share: float, degrees: int = DIMENSIONS) -> float:
    """The value that a chi-square variable with an even number of degrees stays under with probability ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (middle, high) if 1 - above < share else (low, middle)
    return high


class KdTree:
    """Splits points at medians into leaves of at most ``leaf_rows``; equal points may exceed it."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.splits: list[tuple[int, float, int, int] | int] = []  # dimension, value, lower child, upper child; or a leaf
        self.leaves: list[np.ndarray] = []
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        everywhere = np.full(points.shape[1], np.inf)
        self._grow(points, np.arange(len(points)), leaf_rows, -everywhere, everywhere)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf_rows: int, low: np.ndarray, high: np.ndarray) -> int:
        place = len(self.splits)
        self.splits.append(len(self.leaves))
        own = points[rows]
        if len(rows) > leaf_rows:
            widest = int(np.ptp(own, axis=0).argmax())
            cut = float(np.median(own[:, widest]))
            lower = own[:, widest] < cut
            if lower.any():
                middle_high, middle_low = high.copy(), low.copy()
                middle_high[widest] = middle_low[widest] = cut
                first = self._grow(points, rows[lower], leaf_rows, low, middle_high)
                second = self._grow(points, rows[~lower], leaf_rows, middle_low, high)
                self.splits[place] = (widest, cut, first, second)
                return place
        self.leaves.append(rows)
        self.low.append(low)
        self.high.append(high)
        return place

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf whose region each point lies in."""
        found = np.zeros(len(points), np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            place, rows = waiting.pop()
            split = self.splits[place]
            if isinstance(split, int):
                found[rows] = split
            else:
                dimension, cut, first, second = split
                lower = points[rows, dimension] < cut
                waiting += [(first, rows[lower]), (second, rows[~lower])]
        return found

    def leaves_within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point with each leaf whose region is at most its ``reach`` (a squared distance) away: row, leaf.

        Goes down the tree and drops a point where a whole branch is out of reach.
        """
        rows, leaves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        waiting = [(0, np.arange(len(points)), np.zeros(points.shape))]
        while waiting:
            place, own, gaps = waiting.pop()  # gaps: squared distance from the branch's region in each dimension
            near = gaps.sum(axis=1) <= reach[own]
            own, gaps = own[near], gaps[near]
            split = self.splits[place]
            if isinstance(split, int):
                rows.append(own)
                leaves.append(np.full(len(own), split))
            elif len(own):
                dimension, cut, first, second = split
                for child, past in ((first, points[own, dimension] - cut), (second, cut - points[own, dimension])):
                    inner = gaps.copy()
                    inner[past > 0, dimension] = past[past > 0] ** 2
                    waiting.append((child, own, inner))
        return np.concatenate(rows), np.concatenate(leaves)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point from the region of each leaf."""
        total = np.zeros((len(points), len(self.leaves)))
        for d, (low, high) in enumerate(zip(np.array(self.low).T, np.array(self.high).T)):
            own = points[:, d : d + 1]
            total += np.maximum(np.maximum(low - own, own - high), 0) ** 2
        return total


class Projection:
    """Projects vectors whose lengths are at most ``longest``, and queries scaled to that length."""

    def __init__(self, size: int, longest: float, seed: int = 1):
        self.longest = longest
        self.weights = np.random.default_rng(seed).standard_normal((size + 1, DIMENSIONS))

    def vectors(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1), 0))
        return np.column_stack([x, rest]) @ self.weights

    def queries(self, q: np.ndarray) -> np.ndarray:
        return (q * (self.longest / np.linalg.norm(q, axis=1))[:, None]) @ self.weights[:-1]

    def distance(self, q: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Squared distance between scaled queries and vectors with these inner products."""
        return np.maximum(2 * self.longest**2 - 2 * self.longest * products / np.linalg.norm(q, axis=1), 0)


def search_block(
    q: np.ndarray, q_ids: np.ndarray, least: np.ndarray, x: np.ndarray, x_ids: np.ndarray, k: int, projection: Projection, stop: float
) -> pd.DataFrame:
    """Each query's ``k`` nearest vectors of a block that score at least ``least``: query_id, vec_id, score."""
    tree = KdTree(projection.vectors(x), LEAF_ROWS)
    far = tree.distances(projection.queries(q))
    order = far.argsort(axis=1)
    products = np.full((len(q), len(x)), -np.inf)
    top = np.full((len(q), k), -np.inf)
    top[:, 0] = least
    for turn in range(len(tree.leaves)):
        leaf = order[:, turn]
        bound = np.maximum(top.min(axis=1), least)
        reach = np.where(np.isfinite(bound), projection.distance(q, np.where(np.isfinite(bound), bound, 0)), np.inf)
        going = far[np.arange(len(q)), leaf] <= reach * stop + 1e-9
        if not going.any():
            break
        for number in np.unique(leaf[going]):
            queries, rows = np.flatnonzero(going & (leaf == number)), tree.leaves[number]
            found = q[queries] @ x[rows].T
            found[q_ids[queries][:, None] == x_ids[rows]] = -np.inf
            products[np.ix_(queries, rows)] = found
            both = np.concatenate([top[queries], found], axis=1)
            top[queries] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    bound = np.maximum(top.min(axis=1), least)
    at, row = np.nonzero((products >= bound[:, None] - 1e-9) & np.isfinite(products))
    # Scored anew row by row, so that equal vectors have equal scores.
    hits = pd.DataFrame({"query_id": q_ids[at], "vec_id": x_ids[row], "score": np.einsum("ij,ij->i", q[at], x[row])})
    hits = hits.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return hits[hits.groupby("query_id").cumcount() < k]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that can be compared.

    Rows with a NULL id, a NULL or zero vector, or a NULL or non-finite
    component take no part, nor do vectors of another size than the most common.
    """
    value: Column = vectors["embedding"].cast("array<double>")
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = (
        vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), value.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda v: v != 0))
    )
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (common["size"] if common else 0))


def meeting(asked: DataFrame, blocks: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Queries and the vectors of the blocks that they visit, both with a part.

    The queries of a busy block are dealt into parts of about ``block_rows``, each
    with a copy of the block. Blocks without queries are left out.
    """
    busy = asked.groupBy("block").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("query_id"), F.col("parts")).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        asked.join(busy, "block").withColumn("part", part).drop("parts"),
        blocks.join(busy, "block").withColumn("part", copies).drop("parts"),
    )


def nearest(
    vectors: DataFrame,
    is_query: Column,
    *,
    k: int = 20,
    sure: float = 0.97,
    block_rows: int = 2048,
    sample_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest other vectors of each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    Score is the inner product in double precision; ties go to the smaller
    vec_id. A true neighbour is missed with probability ``1 - sure`` at most.
    The cells are laid out by at most ``sample_rows`` vectors, but every vector
    is indexed. Queries and vectors meet in blocks of about ``block_rows``. A vec_id
    must not be used twice.
    """
    rows = stored(usable(vectors), "neighbours")
    result = "query_id long, vec_id long, score double"
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not total:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("vector").collect()])
    projection, stop = Projection(sample.shape[1], longest), chi_square_quantile(sure)
    cells = KdTree(projection.vectors(sample), max(1, int(len(sample) * block_rows / total)))
    cells.leaves = [leaf[:0] for leaf in cells.leaves]  # only the regions are needed from here on

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(cell=cells.leaf_of(projection.vectors(np.stack(frame["vector"]))))

    indexed = stored(rows.mapInPandas(place, "vec_id long, vector array<double>, cell long"), "neighbours")
    # A cell may hold a vector with very many copies, so cells are dealt into blocks of even size.
    sizes = {r["cell"]: r["count"] for r in indexed.groupBy("cell").count().collect()}
    parts = np.array([max(1, math.ceil(sizes.get(c, 0) / block_rows)) for c in range(len(cells.leaves))])
    first = np.concatenate([[0], np.cumsum(parts)])
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    layout = rows.sparkSession.createDataFrame(
        [(int(c), int(first[c]), int(parts[c])) for c in range(len(parts))], "cell long, first long, parts long"
    )
    blocks = indexed.join(layout, "cell").select(
        "vec_id", "vector", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).alias("block")
    )

    def visits(asked: DataFrame, others: bool) -> DataFrame:
        """Send each query to the blocks of its own cell, or of all others within reach."""

        def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if frame.empty:
                    continue
                q, least = np.stack(frame["vector"]), frame["least"].to_numpy(float)
                projected = projection.queries(q)
                own = cells.leaf_of(projected)
                row, cell = np.arange(len(q)), own
                if others:
                    known = np.isfinite(least)
                    reach = np.where(known, projection.distance(q, np.where(known, least, 0)) * stop + 1e-9, np.inf)
                    row, cell = cells.leaves_within(projected, reach)
                    row, cell = row[cell != own[row]], cell[cell != own[row]]
                order = row.argsort(kind="stable")
                chosen = np.split(cell[order], np.searchsorted(row[order], np.arange(1, len(q))))
                yield frame.assign(
                    block=[np.concatenate([np.arange(first[c], first[c + 1]) for c in own_cells] or [[]]).astype(np.int64) for own_cells in chosen]
                )

        chosen = asked.mapInPandas(choose, "query_id long, vector array<double>, least double, block array<long>")
        return chosen.withColumn("block", F.explode("block"))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(
            np.stack(asked["vector"]),
            asked["query_id"].to_numpy(),
            asked["least"].to_numpy(float),
            np.stack(block["vector"]),
            block["vec_id"].to_numpy(),
            k,
            projection,
            stop,
        )

    def searched(asked: DataFrame) -> DataFrame:
        asked, visited = meeting(asked, blocks, block_rows)
        pairs = asked.groupBy("block", "part").cogroup(visited.groupBy("block", "part"))
        return pairs.applyInPandas(search, result)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = stored(searched(visits(queries.withColumn("least", F.lit(float("-inf"))), others=False)), "neighbours")
    ranked = near.withColumn("rank", F.row_number().over(best))
    reached = ranked.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    asked = queries.join(reached, "query_id", "left").select(
        "query_id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least")
    )
    return (
        near.unionByName(searched(visits(asked, others=True)))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
