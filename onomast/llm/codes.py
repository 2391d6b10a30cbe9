"""Vectors compressed to one code per part (product quantisation), fitted through metric trees.

Vectors become integers and are cut into equal consecutive parts. Each part
position has a codebook, fitted by rounds of k-means over all rows: every part
goes to its nearest entry, and each entry moves to the mean of its parts.

Rows are dealt into blocks of bounded size. For each part position a block holds
an anchors hierarchy, built once from the middle out: some points become anchors
that take over the points nearest to them, groups that are still large are split
in the same way, and the anchors' groups are joined, nearest first, up to one root.
Each ball caches the sum and count of its points. A round walks each tree from
the root with the list of entries that may be nearest to some point of a ball;
the list only shrinks on the way down. A ball for which one entry is left goes to
it as a whole, through its cached sums. Sums are integers, so the result does not
depend on how rows are dealt, and equals that of comparing every part with every entry.

* Rows whose vector is null, or holds null or non-finite components, are dropped. So are
  those whose length differs from that of the smallest kept id.
* If the length is no multiple of the parts, zeros fill the last part.
* Ties go to the entry with the lower index. Repeated rows count as often as they
  stand there, and repeated ids are ordered by vector for the first codebook.
* Components are held to +-2**27 after scaling, so that sums and squares stay exact.
* An empty table gives an empty result; fewer rows than entries give fewer entries.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.arrow import map_arrow, ranges
from onomast.session import new_run_dir, spread, write_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
LARGEST = 2**27
BLOCK_ROWS = 4_096
# Points that a ball may hold without being split.
LEAF_POINTS = 32
# Copies of each label's total, over which rows with a frequent label are dealt.
SALTS = 32


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """The points' row numbers in groups, each around an anchor that is nearest to all of its group."""
    wanted = max(2, int(len(points) ** 0.5))
    anchors = [0]
    owner = np.zeros(len(points), dtype=np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(anchors) < wanted and away.max() > 0:
        new = int(away.argmax())
        between = np.sqrt(((points[anchors] - points[new]) ** 2).sum(axis=1))
        # A point less than half as far from its anchor as the new anchor is stays where it is.
        near = np.flatnonzero(2 * away >= between[owner])
        distance = np.sqrt(((points[near] - points[new]) ** 2).sum(axis=1))
        nearer = distance < away[near]
        owner[near[nearer]], away[near[nearer]] = len(anchors), distance[nearer]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return [g for g in np.split(order, np.searchsorted(owner[order], np.arange(1, len(anchors)))) if len(g)]


def _hierarchy(points: np.ndarray, rows: np.ndarray):
    """Nested pairs of balls, with arrays of row numbers as leaves."""
    if len(rows) <= LEAF_POINTS:
        return rows
    groups = _anchors(points[rows])
    if len(groups) < 2:
        return rows
    balls = [_hierarchy(points, rows[g]) for g in groups]
    sizes = [len(g) for g in groups]
    centres = [points[rows[g]].mean(axis=0) for g in groups]
    radii = [float(np.sqrt(((points[rows[g]] - c) ** 2).sum(axis=1).max())) for g, c in zip(groups, centres, strict=True)]
    # Join the two balls that fit into the smallest one, again and again.
    waiting: list[tuple[float, int, int]] = []

    def offer(a: int, others: list[int]) -> None:
        if others:
            apart = np.sqrt(((np.array([centres[b] for b in others]) - centres[a]) ** 2).sum(axis=1))
            radius = (apart + radii[a] + np.array([radii[b] for b in others])) / 2
            for b, r in zip(others, radius.tolist(), strict=True):
                heapq.heappush(waiting, (r, b, a))

    for a in range(len(balls)):
        offer(a, list(range(a)))
    open_balls = set(range(len(balls)))
    while len(open_balls) > 1:
        _, a, b = heapq.heappop(waiting)
        if a not in open_balls or b not in open_balls:
            continue
        open_balls -= {a, b}
        size = sizes[a] + sizes[b]
        centre = (sizes[a] * centres[a] + sizes[b] * centres[b]) / size
        radius = max(float(np.sqrt(((centres[i] - centre) ** 2).sum())) + radii[i] for i in (a, b))
        balls.append((balls[a], balls[b]))
        sizes.append(size)
        centres.append(centre)
        radii.append(radius)
        offer(len(balls) - 1, sorted(open_balls))
        open_balls.add(len(balls) - 1)
    return balls[-1]


class Tree:
    """An anchors hierarchy over one part position of a block's rows; equal parts are one point."""

    def __init__(self, parts: np.ndarray):
        self.points, self.row_point, self.copies = np.unique(parts, axis=0, return_inverse=True, return_counts=True)
        self.row_point = self.row_point.ravel()
        leaves: list[np.ndarray] = []
        begin, end, left, right = [], [], [], []
        held = 0

        def place(ball) -> int:
            nonlocal held
            at = len(begin)
            begin.append(held)
            end.append(0)
            left.append(-1)
            right.append(-1)
            if isinstance(ball, tuple):
                left[at], right[at] = place(ball[0]), place(ball[1])
            else:
                leaves.append(ball)
                held += len(ball)
            end[at] = held
            return at

        place(_hierarchy(self.points.astype(float), np.arange(len(self.points))))
        order = np.concatenate(leaves)
        self.points, self.copies = self.points[order], self.copies[order]
        self.row_point = np.argsort(order)[self.row_point]
        self.begin, self.end, self.left, self.right = (np.array(c) for c in (begin, end, left, right))
        weighted = self.points * self.copies[:, None]
        own = [slice(a, b) for a, b in zip(begin, end, strict=True)]
        self.sums = np.array([weighted[s].sum(axis=0) for s in own])
        self.counts = np.array([self.copies[s].sum() for s in own])
        self.centres = self.sums / self.counts[:, None]
        self.radii = np.sqrt([((self.points[s] - c) ** 2).sum(axis=1).max() for s, c in zip(own, self.centres, strict=True)])

    def owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls that belong to one entry, their entries, the other points, and theirs."""
        balls, ball_owner, points, point_owner = [], [], [], []
        at, possible = np.zeros(1, dtype=np.int64), np.ones((1, len(entries)), dtype=bool)
        while len(at):
            away = np.sqrt(((self.centres[at][:, None] - entries) ** 2).sum(axis=2))
            # No point of the ball is farther from its nearest entry; the margin covers rounding.
            limit = np.where(possible, away, np.inf).min(axis=1) + 2 * self.radii[at]
            possible &= away <= (limit * (1 + 1e-9) + 1e-6)[:, None]
            whole = possible.sum(axis=1) == 1
            balls.append(at[whole])
            ball_owner.append(possible[whole].argmax(axis=1))
            leaf = ~whole & (self.left[at] < 0)
            sizes = self.end[at[leaf]] - self.begin[at[leaf]]
            single = ranges(self.begin[at[leaf]], sizes)
            points.append(single)
            point_owner.append(self._nearest(single, np.repeat(possible[leaf], sizes, axis=0), entries))
            split = ~whole & ~leaf
            at, possible = np.concatenate([self.left[at[split]], self.right[at[split]]]), np.tile(possible[split], (2, 1))
        return tuple(np.concatenate(c) for c in (balls, ball_owner, points, point_owner))

    def _nearest(self, points: np.ndarray, possible: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Each point's nearest possible entry, the first of equally near ones."""
        if not len(points):
            return points
        row, entry = np.nonzero(possible)
        distance = ((self.points[points[row]] - entries[entry]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        nearest = np.flatnonzero(distance == np.minimum.reduceat(distance, starts)[row])
        return entry[nearest[np.flatnonzero(np.diff(row[nearest], prepend=-1))]]

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and count of the parts nearest to each entry."""
        balls, ball_owner, points, point_owner = self.owners(entries)
        sums, counts = np.zeros(entries.shape, dtype=np.int64), np.zeros(len(entries), dtype=np.int64)
        np.add.at(sums, ball_owner, self.sums[balls])
        np.add.at(counts, ball_owner, self.counts[balls])
        np.add.at(sums, point_owner, self.points[points] * self.copies[points, None])
        np.add.at(counts, point_owner, self.copies[points])
        return sums, counts

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's entry, and its squared distance from it."""
        balls, ball_owner, points, point_owner = self.owners(entries)
        found = np.empty(len(self.points), dtype=np.int64)
        sizes = self.end[balls] - self.begin[balls]
        found[ranges(self.begin[balls], sizes)] = np.repeat(ball_owner, sizes)
        found[points] = point_owner
        error = ((self.points - entries[found]) ** 2).sum(axis=1)
        return found[self.row_point], error[self.row_point]


def _integers(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """The usable rows, with the vector as whole numbers in ``whole``."""
    number = F.transform(column, lambda x: x.cast("double"))
    usable = F.col(column).isNotNull() & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x):
        return F.floor(F.least(F.greatest(x * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST))))

    return vectors.where(usable & (F.size(column) > 0)).withColumn("whole", F.transform(number, whole))


def _blocks(rows: DataFrame, kept: str, length: int, parts: int) -> DataFrame:
    """Blocks of rows: the lists of their ``vec_id`` and ``kept`` values, and their trees."""

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        values = table["whole"].combine_chunks().flatten().to_numpy().reshape(-1, length)
        values = np.pad(values, ((0, 0), (0, -length % parts)))
        trees = [Tree(part) for part in np.split(values, parts, axis=1)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), table[c].combine_chunks()) for c in ("vec_id", "kept")]
        return pa.RecordBatch.from_arrays([*lists, pa.array([pickle.dumps(trees)], pa.binary())], ["vec_id", "kept", "trees"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                if size + part.num_rows > BLOCK_ROWS:
                    yield packed(held)
                    held, size = [], 0
                held.append(part)
                size += part.num_rows
        if held:
            yield packed(held)

    kept_type = rows.schema[kept].dataType.simpleString()
    rows = rows.select("vec_id", F.col(kept).alias("kept"), "whole")
    return map_arrow(rows, run, f"vec_id array<bigint>, kept array<{kept_type}>, trees binary")


@dataclass
class Codebooks:
    """The entries of every part position: parts x entries x components."""

    entries: np.ndarray

    @property
    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _moved(blocks: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The entries after one round: the mean, rounded down, of the parts nearest to each."""
    count, width = entries.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("trees"):
                trees = pickle.loads(packed.as_buffer())
                sums, counts = (np.concatenate(c) for c in zip(*[t.totals(e) for t, e in zip(trees, entries, strict=True)], strict=True))
                names = ["entry", "n", *[f"s{i}" for i in range(width)]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.arange(len(counts)), counts, *sums.T)], names)

    schema = ", ".join(["entry long", "n long", *[f"s{i} long" for i in range(width)]])
    found = map_arrow(blocks.select("trees"), run, schema).groupBy("entry").agg(*[F.sum(c).alias(c) for c in ("n", *[f"s{i}" for i in range(width)])])
    moved = entries.reshape(-1, width).copy()
    # One row for each entry, whatever the number of vectors.
    for entry, n, *sums in found.where("n > 0").collect():
        moved[entry] = [s // n for s in sums]
    return moved.reshape(-1, count, width)


def compress(
    vectors: DataFrame, column: str = "embedding", keep: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, Codebooks]:
    """``vec_id``, the column ``keep``, ``code`` and ``error`` of every usable vector; and the codebooks.

    A code is a two-digit hex number for each part (so ``entries`` is at most 256). The
    first codebooks are the parts of the vectors with the smallest ids.
    """
    if not 0 < entries <= 256:
        raise ValueError("A codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    rows = _integers(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), column, F.col(keep).alias("kept")), column, scale)
    first = [r.whole for r in rows.select("vec_id", "whole").orderBy("vec_id", "whole").limit(entries).collect()]
    length = len(first[0]) if first else parts
    start = np.array([v for v in first if len(v) == length], dtype=np.int64).reshape(-1, length)
    books = np.stack(np.split(np.pad(start, ((0, 0), (0, -length % parts))), parts, axis=1))
    rows = spread(rows.where(F.size("whole") == length).select("vec_id", "kept", "whole"))
    blocks = write_table(_blocks(rows, "kept", length, parts), f"{new_run_dir(spark, 'codes')}/blocks")
    for _ in range(rounds if first else 0):
        books = _moved(blocks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, kept, packed in zip(*batch.columns, strict=True):
                found, errors = zip(*[t.codes(e) for t, e in zip(pickle.loads(packed.as_buffer()), books, strict=True)], strict=True)
                text = np.stack(found, axis=1).astype(np.uint8).tobytes().hex()
                codes = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                columns = [ids.values, kept.values, pa.array(codes, pa.string()), pa.array(np.sum(errors, axis=0))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", keep, "code", "error"])

    kept_type = vectors.schema[keep].dataType.simpleString()
    return map_arrow(blocks, run, f"vec_id bigint, `{keep}` {kept_type}, code string, error bigint"), Codebooks(books)


def with_label_error(codes: DataFrame, label: str = "label") -> DataFrame:
    """Add the error summed over all rows with an equal label, nulls together.

    A label may hold a large share of all rows: its total is copied, and its rows are dealt over the copies.
    """
    totals = codes.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = codes.withColumn("_salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int"))
    same = F.col(label).eqNullSafe(F.col("_label")) & (F.col("_salt") == F.col("_copy"))
    return salted.join(totals, same).drop("_label", "_copy", "_salt")


def codes_and_errors(vectors: DataFrame) -> DataFrame:
    """Every vector's code and error, its label's error, and a digest of the codebooks."""
    codes, books = compress(vectors)
    codes = write_table(codes, f"{new_run_dir(vectors.sparkSession, 'codes')}/codes")
    found = with_label_error(codes).withColumn("codebooks_sha256", F.lit(books.sha256))
    return found.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
