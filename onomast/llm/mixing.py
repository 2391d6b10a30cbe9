"""Interleaving sources so that a reader meets them in target proportions at every point.

Each source's documents are cut into blocks. With the share ``w`` of all slots due
to a source, its block ``j`` may not come before slot ``floor(j / w)`` and must
come before slot ``ceil((j + 1) / w)``. Serving the eligible block with the
earliest deadline meets all of these windows, so after any number of slots no
source is a whole block away from its target, until the first source runs out.
From there the others are held to their own proportions in the same way. The
schedule covers the whole run, in exact arithmetic, so no error adds up. One task
works it out, in a few microseconds for each block and with one entry in memory
for each source.

* No document is dropped or repeated; a null source is a source of its own.
* Rows that share a document id share a slot, and the smallest source counts.
* An empty table gives an empty result; extra columns are carried along.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.arrow import map_arrow
from onomast.operators.ranking import row_number_by
from onomast.session import new_run_dir, write_table

BLOCK_DOCUMENTS = 16
BATCH_SLOTS = 100_000


def schedule(weights: list[float], blocks: list[int]) -> Iterator[int]:
    """Which source each slot serves, until all ``blocks`` of every source are served.

    Sources without a weight come after all others, in equal shares.
    """
    left = list(blocks)
    while any(left):
        due = {i: Fraction(weights[i]) for i, n in enumerate(left) if n and weights[i] > 0} or {i: Fraction(1) for i, n in enumerate(left) if n}
        scale = math.lcm(*(w.denominator for w in due.values()))
        share = {i: int(w * scale) for i, w in due.items()}
        total = sum(share.values())
        waiting = [(0, i, 0) for i in share]  # release, source, block
        ready: list[tuple[int, int, int]] = []
        for now in count():
            while waiting and waiting[0][0] <= now:
                _, i, j = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(j + 1) * total // share[i]), i, j))
            _, i, j = heapq.heappop(ready)
            yield i
            left[i] -= 1
            if not left[i]:
                break
            heapq.heappush(waiting, ((j + 1) * total // share[i], i, j + 1))


def _plan(docs: DataFrame, weights: list[float], blocks: list[int]) -> DataFrame:
    """The ``slot`` of every source's (``number``) every ``block``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            served = [0] * len(blocks)
            slots = enumerate(schedule(weights, blocks))
            while part := list(islice(slots, BATCH_SLOTS)):
                rows = []
                for slot, i in part:
                    rows.append((i, served[i], slot))
                    served[i] += 1
                columns = [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["number", "block", "slot"])

    once = docs.sparkSession.range(0, 1, 1, 1)
    return write_table(map_arrow(once, run, "number int, block long, slot long"), f"{new_run_dir(docs.sparkSession, 'mixing')}/plan")


def interleave(
    docs: DataFrame, weights: dict[str | None, float] | None = None, flatten: float = 0.5, block: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """``doc_id``, ``source``, its ``block`` and the ``slot`` in which that block is served.

    ``weights`` gives each source's target; a source that it lacks comes after
    all others. By default a source's target is its number of documents to the power ``flatten``. The
    list of sources, with one count each, is held by the submitting program.
    """
    spark = docs.sparkSession
    ids = docs.groupBy("doc_id").agg(F.min("source").alias("source"))
    sizes = sorted(ids.groupBy("source").count().collect(), key=lambda r: (r["source"] is not None, r["source"]))
    names = [r["source"] for r in sizes]
    targets = [r["count"] ** flatten if weights is None else weights.get(r["source"], 0.0) for r in sizes]
    plan = _plan(docs, targets, [-(-r["count"] // block) for r in sizes])
    known = spark.createDataFrame(list(enumerate(names)), "number int, name string")
    numbered = ids.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    numbered = row_number_by(numbered, ["number"], [F.xxhash64("doc_id"), "doc_id"], "place")
    placed = numbered.withColumn("block", F.floor((F.col("place") - 1) / block))
    return placed.join(plan, ["number", "block"]).select("doc_id", "source", "block", "slot")


def in_mixed_order(docs: DataFrame, column: str | None = None, **options) -> DataFrame:
    """The same rows, in files whose order, read one after the other, follows the schedule.

    Each row's slot is added as ``column``, if that is given.
    """
    slots = interleave(docs, **options).select(F.col("doc_id").alias("_doc"), F.col("slot").alias("_slot"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.join(slots, F.col("doc_id").eqNullSafe(F.col("_doc")))
        .repartitionByRange(n, "_slot", "doc_id")
        .sortWithinPartitions("_slot", "doc_id")
        .select(*docs.columns, *([F.col("_slot").alias(column)] if column else []))
    )
