"""Approximate nearest neighbours by inner product, with vantage-point trees.

Each shard of the vectors gets its own tree. To search by inner product in a
metric tree, vectors are given one more coordinate that brings all of them to
the same length; Euclidean distance then ranks them as the inner product does.
A subtree is skipped when the triangle inequality says that it holds nothing
nearer than ``relax`` times the query's current worst neighbour distance. With
``relax`` 1 the search is exact; smaller values skip more.

* Vectors that are null, all zero, or hold null or non-finite components take no part.
* Of rows with one id, the smallest vector counts; vectors only meet others of their own length.
* Equal vectors are one point in the tree, and ties go to the smaller id.
* Fewer candidates than asked for: all are returned. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.arrow import ranges
from onomast.llm.blocks import distinct_rows, nearest

LEAF = 256
RELAX = 0.9


class Tree:
    """A vantage-point tree over the rows of ``points``, searched for many queries at once."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        self.nodes: list[tuple] = []
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append(())
        if len(rows) <= self.leaf:
            self.nodes[number] = (None, rows)
            return number
        # The point farthest from an arbitrary one lies at the edge and separates the others well.
        edge = rows[np.argmax(((self.points[rows] - self.points[rows[0]]) ** 2).sum(axis=1))]
        away = np.sqrt(((self.points[rows] - self.points[edge]) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        rows, away, half = rows[order], away[order], len(rows) // 2
        inner, outer = self._build(rows[:half]), self._build(rows[half:])
        self.nodes[number] = (edge, (inner, away[0], away[half - 1]), (outer, away[half], away[-1]))
        return number

    def search(self, queries: np.ndarray, k: int, relax: float = RELAX) -> tuple[np.ndarray, np.ndarray]:
        """Each query's ``k`` nearest rows and their squared distances; row -1 where there are fewer."""
        self.best = np.full((len(queries), k), np.inf)
        self.rows = np.full((len(queries), k), -1)
        self.squares, self.own = (self.points**2).sum(axis=1), (queries**2).sum(axis=1)
        self.queries = queries
        seen = np.full(len(queries), -1)
        self._descend(self.root, np.arange(len(queries)), seen)
        self._visit(self.root, np.arange(len(queries)), relax, seen)
        return self.rows, self.best

    def _away(self, who: np.ndarray, vantage: int) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.own[who] + self.squares[vantage] - 2 * self.queries[who] @ self.points[vantage]))

    def _scan(self, who: np.ndarray, rows: np.ndarray) -> None:
        near = self.own[who][:, None] + self.squares[rows] - 2 * self.queries[who] @ self.points[rows].T
        near = np.concatenate([self.best[who], near], axis=1)
        both = np.concatenate([self.rows[who], np.broadcast_to(rows, (len(who), len(rows)))], axis=1)
        top = np.argpartition(near, self.best.shape[1] - 1, axis=1)[:, : self.best.shape[1]]
        self.best[who] = np.take_along_axis(near, top, axis=1)
        self.rows[who] = np.take_along_axis(both, top, axis=1)

    def _descend(self, node: int, who: np.ndarray, seen: np.ndarray) -> None:
        """Search the leaf on whose side each query lies, for a first bound."""
        if not len(who):
            return
        if self.nodes[node][0] is None:
            seen[who] = node
            self._scan(who, self.nodes[node][1])
            return
        vantage, (inner, _, reach), (outer, start, _) = self.nodes[node]
        inside = self._away(who, vantage) <= (reach + start) / 2
        self._descend(inner, who[inside], seen)
        self._descend(outer, who[~inside], seen)

    def _visit(self, node: int, who: np.ndarray, relax: float, seen: np.ndarray) -> None:
        if self.nodes[node][0] is None:
            who = who[seen[who] != node]
            if len(who):
                self._scan(who, self.nodes[node][1])
            return
        vantage, *children = self.nodes[node]
        away = self._away(who, vantage)
        for child, low, high in children:
            least = np.maximum(low - away, away - high)
            worst = np.sqrt(np.maximum(0, self.best[who].max(axis=1)))
            go = who[(least <= relax * worst + 1e-9)]
            if len(go):
                self._visit(child, go, relax, seen)


def search_shard(queries: np.ndarray, points: np.ndarray, k: int, relax: float = RELAX) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hits (query row, point row, inner product) of each query's ``k`` nearest points."""
    first, which = distinct_rows(points)
    distinct = points[first]
    squares = (distinct**2).sum(axis=1)
    lifted = np.column_stack([distinct, np.sqrt(np.maximum(0, squares.max() - squares))])
    rows, _ = Tree(lifted).search(np.column_stack([queries, np.zeros(len(queries))]), min(k, len(distinct)), relax)
    query, found = np.nonzero(rows >= 0)
    found = rows[query, found]
    # The product is summed in the same order for equal vectors, so that ties are exact.
    score = np.array([np.multiply(queries[a], distinct[b]).sum() for a, b in zip(query.tolist(), found.tolist(), strict=True)])
    # Copies of a found vector: the k with the smallest ids (points are in order of id).
    copies = np.argsort(which, kind="stable")
    sizes = np.bincount(which, minlength=len(first))
    starts = np.cumsum(sizes) - sizes
    take = np.minimum(sizes, k)[found]
    return np.repeat(query, take), copies[ranges(starts[found], take)], np.repeat(score, take)


def usable(vectors: DataFrame, column: str = "embedding", zero: bool = False) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can take part; one row for each id."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias("vector"))
    kept = kept.where(F.col("vector").isNotNull() & finite & (F.size("vector") > 0))
    if not zero:
        kept = kept.where(F.exists("vector", lambda x: x != 0))
    return kept.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_by_product(embeddings: DataFrame, is_query, k: int = 20, relax: float = RELAX) -> DataFrame:
    """Each query's ``k`` rows with the largest inner product that its trees find."""

    def search(queries: np.ndarray, points: np.ndarray, k: int):
        return search_shard(queries, points, k, relax)

    return nearest(usable(embeddings), is_query, k, search, "double")
