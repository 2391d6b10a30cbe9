"""Exact search for the highest inner products, with M-trees.

Vectors of whole numbers are stored in pages. Each page has a routing vector, a
covering radius and its distance to the routing vector of the page above. A
page's rows score at most ``q.r + |q| * radius``, and a page's own bound is at
most ``q.parent + |q| * (distance to parent + radius)``, which is known before
``q.r`` is worked out. Pages are searched best bound first, and a query stops
when no page left can hold a row that scores as high as its worst hit.

* Vectors that are null or hold null or non-finite components take no part; zero vectors do.
* Of rows with one id, the smallest vector counts; vectors only meet others of their own length.
* Ties go to the smaller id, also between different vectors.
* Fewer candidates than asked for: all are returned. An empty table gives an empty result.
* Components beyond two to the twentieth power are outside what scores can hold exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.blocks import nearest
from onomast.llm.vptree import usable

PAGE = 128
SCALE = 64


def _spread(points: np.ndarray, count: int) -> np.ndarray:
    """Which of up to ``count`` far-apart rows each row is nearest to."""
    centre = 0
    away = np.full(len(points), np.inf)
    owner = np.zeros(len(points), dtype=np.int64)
    for number in range(count):
        distance = ((points - points[centre]) ** 2).sum(axis=1)
        closer = distance < away
        owner[closer], away[closer] = number, distance[closer]
        centre = int(away.argmax())
        if away[centre] == 0:
            break
    return owner


class Tree:
    """Two levels of pages over the rows of ``points``: inner pages, each with leaf pages below it."""

    def __init__(self, points: np.ndarray, page: int = PAGE):
        self.points = points
        leaves = -(-len(points) // page)
        self.pages: list[np.ndarray] = []
        parents, inner = [], []
        groups = _spread(points, max(1, int(np.sqrt(leaves))))
        for group in np.unique(groups):
            rows = np.flatnonzero(groups == group)
            inner.append(points[rows].mean(axis=0))
            below = _spread(points[rows], -(-len(rows) // page))
            order = np.argsort(below, kind="stable")
            for part in np.array_split(rows[order], -(-len(rows) // page)):
                self.pages.append(part)
                parents.append(len(inner) - 1)
        self.parents, self.inner = np.array(parents), np.stack(inner)
        self.routing = np.stack([points[p].mean(axis=0) for p in self.pages])
        self.radius = np.array([np.sqrt(((points[p] - r) ** 2).sum(axis=1).max()) for p, r in zip(self.pages, self.routing, strict=True)])
        self.to_parent = np.sqrt(((self.routing - self.inner[self.parents]) ** 2).sum(axis=1))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Each query's ``k`` best rows as (row, score), ties to the smaller row; row -1 where there are fewer."""
        count = len(self.points)
        length = np.sqrt((queries**2).sum(axis=1))[:, None]
        slack = 1e-6 * (1 + length * (1 + np.abs(self.points).max(initial=0)))
        # Bounds from the inner pages alone; a page's own bound is worked out when its turn comes.
        bound = (queries @ self.inner.T)[:, self.parents] + length * (self.to_parent + self.radius) + slack
        exact = np.zeros(bound.shape, dtype=bool)
        # Score and row in one number: the score leads, and smaller rows win ties.
        best = np.full((len(queries), k), np.iinfo(np.int64).min)
        worst = np.full(len(queries), -np.inf)
        active = np.arange(len(queries))
        while len(active):
            page = bound[active].argmax(axis=1)
            top = bound[active, page]
            going = top >= worst[active]
            active, page = active[going], page[going]
            order = np.argsort(page, kind="stable")
            edges = np.flatnonzero(np.diff(page[order], prepend=-1, append=len(self.pages)))
            for a, b in zip(edges, edges[1:]):
                who, number = active[order[a:b]], page[order[a]]
                new = who[~exact[who, number]]
                if len(new):
                    own = queries[new] @ self.routing[number] + length[new, 0] * self.radius[number] + slack[new, 0]
                    bound[new, number] = np.minimum(bound[new, number], own)
                    exact[new, number] = True
                    # Queries that now have a better page come back to this one later.
                    who = who[bound[who, number] >= bound[who].max(axis=1)]
                if not len(who):
                    continue
                rows = self.pages[number]
                score = np.rint(queries[who] @ self.points[rows].T).astype(np.int64)
                keys = np.concatenate([best[who], score * count + (count - 1 - rows)], axis=1)
                best[who] = np.partition(keys, keys.shape[1] - k, axis=1)[:, -k:]
                low = best[who].min(axis=1)
                worst[who] = np.where(low == np.iinfo(np.int64).min, -np.inf, low // count)
                bound[who, number] = -np.inf
            active = active[np.isfinite(bound[active]).any(axis=1)]
        rows = np.where(best == np.iinfo(np.int64).min, -1, count - 1 - best % count)
        return rows, best // count


def search_shard(queries: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hits (query row, point row, inner product) of each query's ``k`` best points."""
    rows, scores = Tree(points).search(queries, min(k, len(points)))
    query, at = np.nonzero(rows >= 0)
    return query, rows[query, at], scores[query, at]


def highest_products(embeddings: DataFrame, is_query, k: int = 20, scale: int = SCALE) -> DataFrame:
    """Each query's ``k`` rows with the highest inner product of the scaled, rounded-down components."""
    whole = usable(embeddings, zero=True).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    )
    return nearest(whole, is_query, k, search_shard, "long")
