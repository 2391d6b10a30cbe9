"""Nearest neighbours of a query set among all rows, dealt out in blocks of bounded size.

Candidates are split into shards and queries into blocks by a hash of their id;
one task searches one shard for one block of queries, and each query's best
rows of all shards are merged. Block sizes are fixed, so a task's memory stays
the same however large the tables grow.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onomast.session import ship_package

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096

# (query vectors, candidate vectors, k) -> for each hit its query's row, its candidate's row and its score.
Search = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def distinct_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of the first copy of each distinct vector, and for each row which distinct vector it holds."""
    raw = np.ascontiguousarray(vectors + 0.0)
    _, first, which = np.unique(raw.view(np.dtype((np.void, raw.dtype.itemsize * raw.shape[1]))).ravel(), return_index=True, return_inverse=True)
    return first, which.ravel()


def ranked(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best hits: highest score first, then smallest id."""
    order = np.lexsort((ids, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def nearest(vectors: DataFrame, is_query, k: int, search: Search, score_type: str) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``k`` best other rows.

    ``vectors`` has distinct ``vec_id`` and ``vector`` (array<double>).
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.withColumn("length", F.size("vector"))
    total = vectors.count()
    shards = max(1, -(-total // SHARD_ROWS))
    groups = max(1, -(-vectors.where(is_query).count() // QUERY_ROWS))

    def part(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = vectors.withColumn("shard", part(shards)).withColumn("part", each(groups))
    queries = vectors.where(is_query).withColumn("part", part(groups)).withColumn("shard", each(shards))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if left.empty or right.empty:
            return pd.DataFrame({c: [] for c in columns})
        right = right.sort_values("vec_id")
        asked, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        points = np.stack(right["vector"].to_numpy())
        # A query's own row may be among its hits, so one more than k is looked for.
        row, hit, score = search(np.stack(left["vector"].to_numpy()), points, k + 1)
        keep = asked[row] != ids[hit]
        row, hit, score = row[keep], hit[keep], score[keep]
        best = ranked(row, ids[hit], score, k)
        return pd.DataFrame({"query_id": asked[row[best]], "vec_id": ids[hit[best]], "score": score[best]})

    found = (
        queries.groupBy("length", "shard", "part")
        .cogroup(candidates.groupBy("length", "shard", "part"))
        .applyInPandas(run, f"query_id long, vec_id long, score {score_type}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
