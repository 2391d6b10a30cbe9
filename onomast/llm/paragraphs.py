"""Passages that repeat across documents, wherever they stand in a text.

Texts are read as words in lower case, whatever white space divides them. Two
kinds of repeats are found:

* **Near copies of paragraphs.** A paragraph is a line of at least ``min_words``
  words, or a piece of a run of shorter lines, cut after lines whose hash says so.
  Its set of word shingles gets a MinHash signature whose bands are tuned for high
  recall at the wanted similarity. Paragraphs that collide in a band are joined,
  their exact Jaccard similarity is verified, and the links are clustered by
  connected components. Near copies of a piece have its first and last line.
* **Copies of passages** of at least ``passage_words`` words, also inside a line or with
  lines broken elsewhere. Every run of as many words holds a whole seed: a short
  window of words that is chosen by its own hash only. Equal seeds are extended word by word
  to where the texts part, and what then has enough words is a copy.

In each class the first occurrence (smallest document id, then position) stays, and
every other one is removed. So nothing is lost that no earlier place still says.

Paragraphs with equal words are merged before the banding, so thousands of
copies cost one signature. In a band's bucket every member is first compared
with the bucket's most central one. Members that this leaves in different
components are compared where their rarest shingles allow the wanted similarity
at all: first with the least edited member that has the same rare shingle, then,
if still in different components, with each other. So no link between components is lost, and a large
group of near copies never becomes a set of all its pairs.

* Null and empty texts have no passages and stay as they are.
* Repeated rows are one document: what stays in one of them stays in all. Different
  texts with one document id are told apart by ``text_hash``.
* Words that repeat at once, such as a line said twelve times, are no copy of themselves.
* Extra columns are carried along; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from onomast.llm.arrow import list_column, map_arrow, slices_by_size
from onomast.llm.graph import components
from onomast.llm.scratch import Scratch
from onomast.session import ship_package

MIN_WORDS = 40
SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
# More rows in a band mean fewer chance collisions, and more bands for the same recall.
ROWS_PER_BAND = 4
# One in so many short lines may end a piece.
CUT_LINES = 3
# Fewest words of a passage that is found wherever it stands, and words of a seed (a power of two).
PASSAGE_WORDS = 51
SEED_WORDS = 16
CHUNK_BYTES = 1_000_000
# Copies of a seed that one task compares with the first.
SHARE = 10_000
DOC = ["doc_id", "text_hash"]
# What says where a paragraph, passage or seed is: its document, first word and number of words.
PLACE = [*DOC, "start", "words"]


def band_count(similarity: float, recall: float = RECALL, rows: int = ROWS_PER_BAND) -> int:
    """Bands needed so that a pair at the similarity collides in one of them with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 0.999999) ** rows)))


def _multipliers(count: int) -> np.ndarray:
    """Odd 64-bit factors and offsets for ``count`` hash functions, the same on every machine."""
    words = [xxhash.xxh64_intdigest(str(i).encode(), 7) | 1 for i in range(2 * count)]
    return np.array(words, dtype=np.uint64).reshape(2, count)


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and with how many words each line that has any ends."""
    lines = [line.split() for line in text.lower().split("\n")]
    each = [xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for line in lines for w in line]
    ends = np.cumsum([len(line) for line in lines if line], dtype=np.int64)
    return np.array(each, dtype=np.uint64), ends


def _digest(*parts: np.ndarray) -> int:
    """A number from 0 below 2 to the 63rd for runs of word hashes."""
    return xxhash.xxh3_64_intdigest(b"\n".join(p.tobytes() for p in parts)) >> 1


def split_paragraphs(hashes: np.ndarray, ends: np.ndarray, min_words: int) -> Iterator[tuple[int, int, int]]:
    """First word, number of words and edge of each paragraph.

    Near copies have equal edges: 0 for a long line, and a hash of the first and last line for a piece.
    """
    starts = [0, *ends.tolist()][:-1]
    first = None
    for at, (start, end) in enumerate(zip(starts, ends.tolist(), strict=True)):
        if end - start >= min_words:
            yield start, end - start, 0
            first = None
            continue
        first = at if first is None else first
        last = at + 1 == len(ends) or ends[at + 1] - end >= min_words
        if end - starts[first] >= min_words and (last or _digest(hashes[start:end]) % CUT_LINES == 0):
            yield starts[first], end - starts[first], _digest(hashes[starts[first] : ends[first]], hashes[start:end])
            first = None


def _shingles(hashes: np.ndarray, size: int, edge: int) -> np.ndarray:
    """The set of a paragraph's word shingles, as hashes."""
    mixed = hashes[: max(1, len(hashes) - size + 1)].copy()
    for k in range(1, min(size, len(hashes))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(mixed)]
    return np.unique(mixed ^ np.uint64(edge))


def _sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest value of every ``width`` values in a row."""
    done = 1
    while 2 * done <= width:
        values = extreme(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return extreme(values[: len(values) - rest], values[rest:]) if rest else values


def seeds(hashes: np.ndarray, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where seeds start, and their keys.

    Of all windows that start within the reach of one passage, that with the least
    key is a seed. So equal passages hold the same seed, whatever stands around them.
    """
    if len(hashes) < passage_words:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    keys, width = hashes, 1
    while width < SEED_WORDS:
        keys = (keys[:-width] ^ (keys[:-width] >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + keys[width:]
        width *= 2
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(1)
    reach = passage_words - SEED_WORDS + 1
    least = np.pad(_sliding(np.minimum, keys, reach), reach - 1)
    at = np.flatnonzero(_sliding(np.maximum, least, reach) == keys)
    # Words that repeat at once make seeds that overlap with their own copy.
    order = np.lexsort((at, keys[at]))
    at = at[order]
    again = (np.diff(keys[at], prepend=~keys[at[:1]]) == 0) & (np.diff(at, prepend=-reach) < SEED_WORDS)
    at = np.sort(at[~again])
    return at, keys[at].view(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def signatures(docs: DataFrame, min_words: int, passage_words: int, shingle_words: int, bands: int) -> DataFrame:
    """One row per paragraph and seed: where it is, and ``key``, equal for equal words.

    Only paragraphs have an ``edge`` and ``bands``.
    """
    factors, offsets = _multipliers(bands * ROWS_PER_BAND)
    names = [*PLACE, "key", "edge", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "text", CHUNK_BYTES):
                rows, sets, docs_of, marks_of, starts, keys = [], [], [], [], [], []
                for doc, mark, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    hashes, ends = word_hashes(text)
                    for start, size, edge in split_paragraphs(hashes, ends, min_words):
                        own = hashes[start : start + size]
                        rows.append((doc, mark, start, size, _digest(own), edge))
                        sets.append(_shingles(own, shingle_words, edge))
                    at, key = seeds(hashes, passage_words)
                    docs_of += [doc] * len(at)
                    marks_of += [mark] * len(at)
                    starts.append(at)
                    keys.append(key)
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays([*columns, _bands(sets, factors, offsets, bands)], names)
                if docs_of:
                    n, at = len(docs_of), np.concatenate(starts).astype(np.int32)
                    columns = [docs_of, marks_of, at, np.full(n, SEED_WORDS, np.int32), np.concatenate(keys), [None] * n]
                    columns = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.nulls(n, pa.list_(pa.int64()))], names)

    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    schema = "doc_id long, text_hash long, start int, words int, key long, edge long, bands array<long>"
    return map_arrow(_texts(docs), run, schema)


def _bands(sets: list[np.ndarray], factors: np.ndarray, offsets: np.ndarray, bands: int) -> pa.ListArray:
    counts = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    flat, starts = np.concatenate(sets), np.cumsum(counts) - counts
    signature = np.empty((len(sets), len(factors)), dtype=np.uint64)
    for k, (factor, offset) in enumerate(zip(factors, offsets, strict=True)):
        signature[:, k] = np.minimum.reduceat(flat * factor + offset, starts)
    mixed = np.zeros((len(sets), bands), dtype=np.uint64)
    for row in range(ROWS_PER_BAND):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + signature[:, row::ROWS_PER_BAND]
    return list_column(mixed.reshape(-1).view(np.int64), np.full(len(sets), bands))


def _joined(docs: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """Documents with what ``places`` (``_doc``, ``_hash`` and more) says about them."""
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(places, same, how)


def _fetched(docs: DataFrame, wanted: DataFrame, shingle_words: int, reach: int) -> DataFrame:
    """Look again at the places in ``wanted``: the shingles of paragraphs, and the words around seeds.

    ``left`` and ``right`` are short hashes of the ``reach`` words before and after a seed, nearest first.
    """
    fields = ("start", "words", "key", "edge")
    lists = wanted.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(F.collect_set(F.struct(*fields)).alias("_at"))
    texts = _joined(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), lists)
    names = [*DOC, "start", "key", "shingles", "left", "right"]
    short, whole = pa.list_(pa.int16()), pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "text", CHUNK_BYTES):
                rows = []
                for doc, mark, text, *places in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    hashes, _ = word_hashes(text)
                    near = hashes.astype(np.uint16).view(np.int16)
                    for start, size, key, edge in zip(*places, strict=True):
                        if edge is None:
                            after = near[start + size : start + size + reach]
                            rows.append((doc, mark, start, key, None, near[max(0, start - reach) : start][::-1], after))
                        else:
                            rows.append((doc, mark, start, key, _shingles(hashes[start : start + size], shingle_words, edge).view(np.int64), None, None))
                if rows:
                    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), whole, short, short]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    schema = "doc_id long, text_hash long, start int, key long, shingles array<long>, left array<smallint>, right array<smallint>"
    return map_arrow(texts.select("doc_id", F.col("_hash").alias("text_hash"), "text", *[F.col(f"_at.{f}").alias(f) for f in fields]), run, schema)


def _verified(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = shingles.join(wanted, "node", "left_semi")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(shared >= similarity * (F.size("sa") + F.size("sb") - shared))
        .select("a", "b")
    )


def _rare_shingles(apart: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The shingles by which sets (``node``, ``root``, ``size``) must meet if they are similar enough.

    Each set's shingles are ordered from rare to common. Of two similar sets,
    the first shingle that they share stands so early in both that enough can
    still follow it: ``left`` counts what does, itself included.
    """
    sets = shingles.join(apart, "node").withColumn("size", F.size("shingles"))
    single = sets.select("node", "root", "size", F.explode("shingles").alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    ordered = single.join(counts, "shingle").groupBy("node", "root", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("found"))
    early = F.slice("found", 1, F.col("size") - F.ceil(similarity * F.col("size") - 1e-9).cast("int") + 1)
    early = ordered.select("node", "root", "size", F.posexplode(early).alias("place", "at"))
    return early.where("at.n > 1").select("node", "root", "size", "at.shingle", (F.col("size") - F.col("place")).alias("left"))


def _central_pairs(early: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each rare shingle's least edited set with the shingle's other sets."""
    top = early.groupBy("shingle").agg(F.max(F.struct("left", (-F.col("node")).alias("last"), "root")).alias("top"))
    met = early.join(top, "shingle").where("root <> top.root")
    return met.select((-F.col("top.last")).alias("a"), F.col("node").alias("b")).distinct()


def _close_pairs(early: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) with different roots that may be similar enough; none that is gets lost."""
    meeting = early.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    early = early.join(meeting.select("shingle"), "shingle", "left_semi")
    other = early.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "size", "left")])
    needed = (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-9
    return (
        early.join(other, "shingle")
        .where((F.col("root") < F.col("other_root")) & (F.least("left", "other_left") >= needed))
        .select(F.col("node").alias("a"), F.col("other_node").alias("b"))
        .distinct()
    )


def _rooted(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _buckets(found: DataFrame, scratch: Scratch) -> DataFrame:
    """Distinct paragraphs that share a band's bucket with another: ``node`` (the key), bucket and its ``centre``."""
    nodes = found.where("edge IS NOT NULL").select(F.col("key").alias("node"), "bands").dropDuplicates(["node"])
    banded = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    bucket = Window.partitionBy("band", "value")
    met = scratch.write(banded.withColumn("n", F.count(F.lit(1)).over(bucket)).where("n > 1"), "met")
    # A bucket's centre is the member that meets most others in all its buckets: the least edited of near copies.
    weights = met.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = met.join(weights, "node").groupBy("band", "value").agg(F.max(F.struct("weight", -F.col("node"))).alias("top"))
    centres = centres.select("band", "value", (-F.col("top.col2")).alias("centre"))
    members = scratch.write(met.drop("n").join(centres, ["band", "value"]), "members")
    scratch.drop("met")
    return members


def _similar(members: DataFrame, shingles: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """``node`` and ``root`` of the paragraphs that are linked to others by near copies."""
    stars = members.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = scratch.write(_verified(stars, shingles, similarity), "stars")
    roots = scratch.write(components(links, "a", "b"), "star_roots")
    # What the stars left apart: members of a bucket that are in different components.
    placed = _rooted(members, roots)
    mixed = placed.groupBy("band", "value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = placed.join(mixed.select("band", "value"), ["band", "value"], "left_semi").select("node", "root").distinct()
    apart = scratch.write(apart, "apart")
    early = scratch.write(_rare_shingles(apart, shingles, similarity), "early")
    more = scratch.write(_verified(_central_pairs(early), shingles, similarity), "central")
    links = links.unionByName(more)
    early = _rooted(early.drop("root"), scratch.write(components(links, "a", "b"), "central_roots"))
    rest = scratch.write(_verified(_close_pairs(early, similarity), shingles, similarity), "rest")
    return components(links.unionByName(rest), "a", "b")


def _near_copies(found: DataFrame, roots: DataFrame) -> DataFrame:
    """Paragraphs that have a near or exact copy, with their class."""
    paragraphs = found.where("edge IS NOT NULL")
    copied = paragraphs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("key").alias("node"), F.col("key").alias("root"))
    linked = roots.unionByName(roots.select(F.col("root").alias("node"), "root"))
    classes = linked.unionByName(copied.join(linked, "node", "left_anti")).distinct()
    spread = paragraphs.join(classes.select(F.col("node").alias("key"), F.col("root").alias("class_id")), "key").select(*PLACE, "class_id")
    kept = spread.groupBy("class_id").agg(F.min(F.struct(*PLACE)).alias("kept"))
    return spread.join(kept, "class_id").select(*PLACE, "class_id", (F.struct(*PLACE) != F.col("kept")).alias("removed"))


def _agreeing(a: str, b: str) -> Column:
    """In how many items from the first on two arrays agree."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def _merged(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``run``, equal for ranges (``start``, ``end``) of the same keys that touch."""
    before = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached, 0).otherwise(1)
    return ranges.withColumn("opens", opens).withColumn("run", F.sum("opens").over(before)).drop("opens")


def _copies(around: DataFrame, counts: DataFrame, passage_words: int) -> DataFrame:
    """Passages (``start``, ``words``) that an earlier place has too: ``of_doc``, ``of_hash``, ``of_start`` say where.

    ``around`` are the repeated seeds with the words around them.
    """
    place = F.struct(*DOC, "start")
    firsts = around.groupBy("key").agg(F.min(F.struct(place.alias("place"), "left", "right")).alias("first")).join(counts, "key")
    # A seed may have a large share of all rows: its copies are dealt over copies of the first.
    shares = (F.col("n") / SHARE).cast("int")
    dealt = around.join(counts, "key").withColumn("share", F.pmod(F.xxhash64(*DOC, "start"), 1 + shares))
    firsts = firsts.withColumn("share", F.explode(F.sequence(F.lit(0), shares)))
    firsts = firsts.select("key", "share", F.col("first.place").alias("of"), F.col("first.left").alias("of_left"), F.col("first.right").alias("of_right"))
    both = dealt.join(firsts, ["key", "share"]).where(place != F.col("of"))
    left, right = _agreeing("left", "of_left"), _agreeing("right", "of_right")
    ranges = both.select(
        *DOC,
        (F.col("start") - left).alias("start"),
        (F.col("start") + SEED_WORDS + right).alias("end"),
        F.col("of.doc_id").alias("of_doc"),
        F.col("of.text_hash").alias("of_hash"),
        (F.col("start") - F.col("of.start")).alias("shift"),
    )
    line = [*DOC, "of_doc", "of_hash", "shift"]
    whole = _merged(ranges.distinct(), line).groupBy(*line, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    overlaps = F.col("of_doc").eqNullSafe(F.col("doc_id")) & (F.col("of_hash") == F.col("text_hash")) & (F.col("end") - F.col("shift") > F.col("start"))
    whole = whole.withColumn("words", F.col("end") - F.col("start")).where((F.col("words") >= passage_words) & ~overlaps)
    copies = whole.select(*PLACE, "end", F.struct("of_doc", "of_hash", (F.col("start") - F.col("shift")).alias("of_start")).alias("of"))
    # A seed at a passage's edge may be missing in its first occurrence, and so lead to a part of a later one.
    before = Window.partitionBy(*DOC).orderBy("start", F.desc("end"), "of").rowsBetween(Window.unboundedPreceding, -1)
    copies = copies.withColumn("around", F.max(F.struct("end", "of")).over(before))
    part = (F.col("around.end") >= F.col("end")) & (F.col("around.of") < F.col("of"))
    return copies.where(~F.coalesce(part, F.lit(False))).select(*PLACE, "of.*")


def _copied_passages(copies: DataFrame) -> DataFrame:
    """The copies and their first occurrences, with a class for each stretch of text that has copies."""
    source = copies.select(F.col("of_doc").alias("doc_id"), F.col("of_hash").alias("text_hash"), F.col("of_start").alias("start"), "words")
    source = source.distinct().withColumn("end", F.col("start") + F.col("words"))
    runs = _merged(source, DOC)
    stretch = runs.groupBy(*DOC, "run").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    named = runs.join(stretch.withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash", "run": "_run"}), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")) & (F.col("run") == F.col("_run")))
    named = named.withColumn("class_id", F.xxhash64("doc_id", "text_hash", "first"))
    kept = named.select(*DOC, F.col("first").alias("start"), (F.col("last") - F.col("first")).alias("words"), "class_id").distinct()
    named = named.select(*[F.col(c).alias(f"_{c}") for c in (*PLACE, "class_id")])
    same = copies["of_doc"].eqNullSafe(F.col("_doc_id")) & (copies["of_hash"] == F.col("_text_hash")) & (copies["of_start"] == F.col("_start")) & (copies["words"] == F.col("_words"))
    removed = copies.join(named, same).select(*PLACE, F.col("_class_id").alias("class_id"), F.lit(True).alias("removed"))
    return removed.unionByName(kept.withColumn("removed", F.lit(False)))


def repeated_paragraphs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    passage_words: int = PASSAGE_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """One row per paragraph or passage that has a near or exact copy elsewhere.

    ``doc_id``, ``text_hash``, ``start`` (its first word's number, from 0), ``words`` (how
    many), ``class_id`` (equal for all copies), ``removed`` (false for the occurrence that
    stays) and ``kind``: ``paragraph`` for near copies, ``passage`` for copies wherever they
    stand. The same words may belong to both kinds.
    """
    if passage_words < SEED_WORDS:
        raise ValueError(f"A passage has at least {SEED_WORDS} words")
    scratch = Scratch(docs.sparkSession, "paragraphs")
    found = scratch.write(signatures(docs, min_words, passage_words, shingle_words, band_count(similarity)), "found")
    members = _buckets(found, scratch)
    near = members.select(F.col("node").alias("key")).distinct()
    firsts = found.where("edge IS NOT NULL").join(near, "key", "left_semi").groupBy("key").agg(F.min(F.struct(*PLACE, "edge")).alias("first"))
    single = found.where("edge IS NULL").select(*PLACE, "key", "edge")
    counts = single.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counts = scratch.write(counts, "seed_counts")
    wanted = firsts.select("first.*", "key").unionByName(single.join(counts, "key", "left_semi"))
    fetched = scratch.write(_fetched(docs, wanted, shingle_words, passage_words - SEED_WORDS + 1), "fetched")
    shingles = fetched.where("shingles IS NOT NULL").select(F.col("key").alias("node"), "shingles").dropDuplicates(["node"])
    roots = _similar(members, shingles, similarity, scratch)
    near_copies = scratch.write(_near_copies(found, roots), "near_copies")
    around = fetched.where("shingles IS NULL").drop("shingles")
    copies = scratch.write(_copies(around, counts, passage_words), "copies")
    scratch.drop("found", "members", "seed_counts", "fetched")
    passages = _copied_passages(copies).withColumn("kind", F.lit("passage"))
    return near_copies.withColumn("kind", F.lit("paragraph")).unionByName(passages)


_WORD = re.compile(r"\S+")


def without_words(text: str, starts: list[int], ends: list[int]) -> str:
    """The text without ranges of its words, and without the white space before each."""
    spans = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in sorted(zip(starts, ends, strict=True)):
        cut = spans[start - 1][1] if start else 0
        if cut > at:
            kept.append(text[at:cut])
        at = max(at, spans[end - 1][1])
    left = "".join([*kept, text[at:]])
    return left if min(starts) else left.lstrip()


@F.arrow_udf(StringType())
def _shortened(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(text.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True)
    return pa.array([None if at is None else without_words(t, at, to) for t, at, to in rows], pa.string())


def without_repeats(docs: DataFrame, **options) -> DataFrame:
    """The documents without the removed passages; documents that this leaves without any text go.

    A column ``n_chars`` is brought up to date.
    """
    ship_package(docs.sparkSession)
    gone = (
        repeated_paragraphs(docs, **options)
        .where("removed")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set(F.struct("start", (F.col("start") + F.col("words")).alias("end"))).alias("_gone"))
    )
    joined = _joined(docs, gone, "left")
    touched = F.col("_gone").isNotNull()
    joined = joined.withColumn("_left", _shortened(F.when(touched, F.col("text")), "_gone.start", "_gone.end"))
    joined = joined.withColumn("text", F.when(touched, F.col("_left")).otherwise(F.col("text"))).where(~touched | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(touched, length).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)
