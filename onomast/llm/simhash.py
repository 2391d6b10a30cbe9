"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

A fingerprint has one bit for each bit position of the hashed word shingles:
set when more than half of the shingles' hashes have it set. Documents are
linked when their fingerprints differ in at most ``max_distance`` bits.

Equal fingerprints are merged first, so copies cost nothing further. The
distinct ones are dealt out by each of ``max_distance + 1`` bit blocks: two
fingerprints within the distance agree on at least one block. Among those that
share a block, a binary trie is joined with itself: pairs of nodes go down
together, add up the bits in which they differ, and stop when these exceed the
distance. A group of near copies of any size has a limited number of distinct
fingerprints, since all of them lie within a few bits of one another. Each
block's links are reduced to one star per component before they leave the task.

* Null and empty texts have fingerprint zero and link like any other.
* Fewer words than the shingle length make one shingle of all the words.
* Ties: the smallest document id names a component. Repeated rows are one document
  and stay or go together; different texts with one id are judged each on its own.
* Extra columns of the input are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.arrow import map_arrow, map_pandas
from onomast.llm.graph import components
from onomast.session import new_run_dir, write_table

HASH_SEED = 42
# Shingles whose bits are counted at a time.
SHINGLE_CHUNK = 1 << 16
# Fingerprints joined at a time, in whole buckets, and node pairs held at a time.
BATCH_FINGERPRINTS = 1 << 16
HELD_PAIRS = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    shingles = max(1, len(words) - shingle_words + 1)
    ends = (starts + sizes - 1)[-shingles:]
    digest, votes = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64)
    for at in range(0, shingles, SHINGLE_CHUNK):
        spans = zip(starts[at : min(shingles, at + SHINGLE_CHUNK)].tolist(), ends[at : at + SHINGLE_CHUNK].tolist(), strict=True)
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans])
        votes += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > shingles).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``simhash``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(marks.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "simhash"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return map_arrow(texts, run, "doc_id long, text_hash long, simhash long")


class Forest:
    """Disjoint sets over positions, each named by its smallest member."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        up = self.parent[at]
        while True:
            higher = self.parent[up]
            if np.array_equal(higher, up):
                return up
            up = higher

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def _trie_join(marks: np.ndarray, edges: np.ndarray, top: int, max_distance: int, forest: Forest) -> None:
    """Join the tries of sorted ``marks`` with themselves, one for each bucket between two ``edges``.

    Bits above ``top`` are equal within a bucket. A node is a range of marks
    that share all higher bits; its children are told apart by the next bit.
    """
    zeros: dict[int, np.ndarray] = {}

    def split(bit: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if bit not in zeros:
            clear = (marks >> np.uint64(bit)) & np.uint64(1) == 0
            zeros[bit] = np.concatenate([[0], np.cumsum(clear)])
        return low + zeros[bit][high] - zeros[bit][low]

    start, end = edges[:-1], edges[1:]
    many = end - start > 1
    start, end = start[many], end[many]
    stack = [(top - 1, np.stack([start, end, start, end]), np.zeros(len(start), dtype=np.int64))]
    while stack:
        bit, pairs, spent = stack.pop()
        if pairs.shape[1] > HELD_PAIRS:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:], spent[half:]), (bit, pairs[:, :half], spent[:half])]
            continue
        a0, a1, b0, b1 = pairs
        # Small nodes and finished paths: compare the marks themselves.
        sizes = (a1 - a0) * (b1 - b0)
        small = (sizes <= 16) | (bit < 0)
        if small.any():
            who = np.flatnonzero(small)
            for part in np.array_split(who, max(1, int(sizes[who].sum()) // HELD_PAIRS)):
                n = sizes[part]
                pair = np.repeat(part, n)
                k = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
                width = (b1 - b0)[pair]
                i, j = a0[pair] + k // width, b0[pair] + k % width
                near = (i < j) & (np.bitwise_count(marks[i] ^ marks[j]) <= max_distance)
                forest.link(i[near], j[near])
            keep = ~small
            a0, a1, b0, b1, spent = a0[keep], a1[keep], b0[keep], b1[keep], spent[keep]
        if not len(a0):
            continue
        am, bm, same = split(bit, a0, a1), split(bit, b0, b1), a0 == b0
        children = [
            (np.stack([a0, am, b0, bm]), spent),
            (np.stack([am, a1, bm, b1]), spent),
            (np.stack([a0, am, bm, b1]), spent + 1),
            (np.stack([am, a1, b0, bm])[:, ~same], (spent + 1)[~same]),
        ]
        pairs = np.concatenate([c[0] for c in children], axis=1)
        spent = np.concatenate([c[1] for c in children])
        keep = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (spent <= max_distance)
        stack.append((bit - 1, pairs[:, keep], spent[keep]))


def _joined(frame: pd.DataFrame, bits: np.ndarray, max_distance: int) -> pd.DataFrame:
    """Stars that link the nodes of whole buckets, each row being a mark turned so that its block leads."""
    frame = frame.sort_values(["block", "turned"])
    block, node = frame["block"].to_numpy(), frame["node"].to_numpy()
    marks = frame["turned"].to_numpy().view(np.uint64)
    forest = Forest(len(marks))
    for k in np.unique(block):
        low, high = np.searchsorted(block, [k, k + 1])
        lead = marks[low:high] >> np.uint64(64 - bits[k])
        edges = np.concatenate([[0], np.flatnonzero(np.diff(lead)) + 1, [high - low]])
        part = Forest(high - low)
        _trie_join(marks[low:high], edges, 64 - int(bits[k]), max_distance, part)
        forest.parent[low:high] = part.roots(np.arange(high - low)) + low
    root = forest.parent
    least = node.copy()
    np.minimum.at(least, root, node)
    out = pd.DataFrame({"a": node, "b": least[root]})
    return out[out["a"] != out["b"]]


def fingerprint_links(marks: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within the distance of each other.

    ``marks`` has distinct fingerprints ``simhash``, each with an integer ``node``.
    """
    blocks = max_distance + 1
    cuts = np.linspace(0, 64, blocks + 1).astype(int)
    bits = np.diff(cuts)

    def turned(k: int):
        left = int(cuts[k])
        mark = F.col("simhash")
        return mark if left == 0 else F.shiftleft(mark, left).bitwiseOR(F.shiftrightunsigned(mark, 64 - left))

    rows = marks.select(
        "node",
        F.explode(F.array(*[F.struct(F.lit(k).alias("block"), turned(k).alias("turned")) for k in range(blocks)])).alias("x"),
    ).select("node", "x.block", "x.turned")
    lead = F.expr("shiftrightunsigned(turned, " + "CASE block " + " ".join(f"WHEN {k} THEN {64 - b}" for k, b in enumerate(bits)) + " END)")
    rows = rows.withColumn("lead", lead)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows_held = [], 0
        for frame in frames:
            held.append(frame)
            rows_held += len(frame)
            if rows_held < BATCH_FINGERPRINTS:
                continue
            # The last bucket may go on in the next frame.
            frame = pd.concat(held)
            last = (frame["block"] == frame["block"].iat[-1]) & (frame["lead"] == frame["lead"].iat[-1])
            if not last.all():
                yield _joined(frame[~last], bits, max_distance)
                frame = frame[last]
            held, rows_held = [frame], len(frame)
        if held:
            yield _joined(pd.concat(held), bits, max_distance)

    dealt = rows.repartition("block", "lead").sortWithinPartitions("block", "lead")
    return map_pandas(dealt, run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hex digits), ``component_id`` and ``text_hash``.

    The component is named by the smallest ``doc_id`` that can be reached over links.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    prints = write_table(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    marks = write_table(prints.groupBy("simhash").agg(F.min("doc_id").alias("node")), f"{folder}/distinct")
    roots = components(fingerprint_links(marks, max_distance), "a", "b")
    named = write_table(
        marks.join(roots, "node", "left").select("simhash", F.coalesce("root", "node").alias("component_id")),
        f"{folder}/components",
    )
    return prints.join(named, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id", "text_hash"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest id stays."""
    groups = near_duplicates(docs, shingle_words, max_distance)
    removed = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(removed, (docs["doc_id"] == removed["_doc"]) & (F.xxhash64(docs["text"]) == removed["_hash"]), "left_anti")
