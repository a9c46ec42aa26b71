"""Exact search for the vectors with the largest inner products, by M-trees.

Vectors are dealt at random over trees of a few thousand, and queries over blocks;
each task searches one tree for one block. Inner products order candidates as
distances do once every candidate gets one more component that makes all equally long.

A tree's root holds pivots, each with a page of the vectors nearest to it and the
page's covering radius; a page keeps its vectors' distances to the pivot. Queries open
pages best first. By the triangle inequality the radius rules out whole pages,
and the kept distances rule out vectors, before any product is computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLACK = 1e-6  # relative; bounds are rounded, scores are not


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; beyond 64 bits they stay at the limit."""
    if not len(a) or not len(b) or np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], dtype=object) @ np.array([[int(x) for x in row] for row in b], dtype=object).T
    return np.clip(exact, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)


class MetricTree:
    """A root of pivots over pages of vectors, for search by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors ** 2).sum(axis=1)
        self.longest = squares.max()
        lift = np.sqrt(self.longest - squares)
        at = np.unique(np.linspace(0, len(ids) - 1, int(np.sqrt(len(ids))) + 1).astype(int))
        inner = self.vectors @ self.vectors[at].T + np.outer(lift, lift[at])
        away = np.sqrt(np.maximum(2 * self.longest - 2 * inner, 0))
        nearest = away.argmin(axis=1)
        self.pages = [np.flatnonzero(nearest == p) for p in range(len(at))]
        self.pivots = self.vectors[at]
        self.to_pivot = away[np.arange(len(ids)), nearest]
        self.radius = np.array([self.to_pivot[page].max() if len(page) else 0.0 for page in self.pages])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's best ``k`` vectors, its own id left out; places not filled have id -1."""
        reach = (queries ** 2).sum(axis=1) + self.longest
        apart = np.sqrt(np.maximum(reach[:, None] - 2 * queries @ self.pivots.T, 0))

        def most(distance: np.ndarray, of: np.ndarray) -> np.ndarray:
            """The largest inner product that a vector at this distance or more can have."""
            return (of[:, None] - np.maximum(distance, 0) ** 2) / 2 + SLACK * (of[:, None] + 1)

        promise = most(apart - self.radius, reach)
        order = np.argsort(-promise, axis=1, kind="stable")
        none = np.iinfo(np.int64).min
        scores, ids = np.full((len(queries), k), none), np.full((len(queries), k), -1)
        everyone = np.arange(len(queries))
        for turn in range(len(self.pages)):
            page_of = order[:, turn]
            active = everyone[promise[everyone, page_of] >= scores[:, -1]]
            if not len(active):
                break
            for p in np.unique(page_of[active]):
                asking = active[page_of[active] == p]
                page = self.pages[p]
                near = most(np.abs(apart[asking, p][:, None] - self.to_pivot[page]), reach[asking]) >= scores[asking, -1][:, None]
                page = page[near.any(axis=0)]
                if not len(page):
                    continue
                found = products(queries[asking], self.vectors[page])
                found[self.ids[page] == query_ids[asking][:, None]] = none
                better = (found >= scores[asking, -1][:, None]).any(axis=1)
                rows = asking[better]
                both = np.hstack([scores[rows], found[better]])
                names = np.hstack([ids[rows], np.broadcast_to(self.ids[page], (len(rows), len(page)))])
                names = np.where(both == none, -1, names)
                best = np.lexsort((names, -np.maximum(both, none + 1)), axis=1)[:, :k]
                scores[rows], ids[rows] = np.take_along_axis(both, best, axis=1), np.take_along_axis(names, best, axis=1)
        return ids, scores


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, tree_size: int = 4096, block_size: int = 4096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``k`` best of all other vectors.

    Both tables have ``vec_id`` and ``embedding``. A component ``x`` counts as ``floor(scale * x)``; the
    score is the inner product, ties go to the smaller id. Rows with a null id or
    a vector that is null or has null or non-finite components take no part. Missing
    components of shorter vectors count as 0. Of rows that share an id one is
    taken. No query finds its own id.
    """
    def whole(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).dropDuplicates(["vec_id"])
                .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")))

    vectors, queries = whole(vectors), whole(queries)
    n = vectors.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width")).first()
    width = max(n["width"], queries.agg(F.max(F.size("embedding"))).first()[0] or 0)
    trees, blocks = n["n"] // tree_size + 1, queries.count() // block_size + 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(parts)), other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>"))})

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = MetricTree(held["vec_id"].to_numpy(), np.floor(scale * _matrix(held["embedding"], width)))
        names = asked["vec_id"].to_numpy()
        ids, scores = tree.search(names, np.floor(scale * _matrix(asked["embedding"], width)), k)
        filled = scores > np.iinfo(np.int64).min
        return pd.DataFrame({"query_id": np.repeat(names, filled.sum(axis=1)), "vec_id": ids[filled], "score": scores[filled]})

    found = (dealt(vectors, "tree", trees, "block", blocks).groupBy("tree", "block")
             .cogroup(dealt(queries, "block", blocks, "tree", trees).groupBy("tree", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
