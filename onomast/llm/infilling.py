"""Fill-in-middle training texts: a document is cut into prefix, middle and suffix, and the middle moves to the end.

Cuts fall between units: a run of ASCII letters or any other single character
("token"), or a line with its line break ("line"). Code points are classed by
what starts at them, and a wavelet matrix over these classes counts a class
before any position in two steps. Counts of the classes combine into the
number of units that start before a position, and a bisection on that number
finds where the wanted unit starts, for all documents of a slice at once.

How a document is cut and laid out depends only on a seed and its ``doc_id``, so
repeated rows are treated alike. A null id counts as an empty one.

* Null texts count as empty. Empty texts, and texts that hold one of the marks,
  stay plain, so the original can always be read back from the output.
* Extra columns may be carried along with ``keep``; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.llm.arrow import slices_by_size
from onomast.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percentages: documents left plain, and of the others those whose suffix comes first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
SEED = 1
CHUNK_BYTES = 4_000_000

# Classes of code points: inside a word, first of a token, first of a line (and so of a token).
WITHIN, TOKEN, LINE = 0, 1, 2
STARTS = {"token": (TOKEN, LINE), "line": (LINE,)}


class WaveletMatrix:
    """Counts of a symbol before any position of a sequence, with two bits kept per symbol."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in (1, 0):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 + 1, dtype="<u8")
            packed.view(np.uint8)[: -(-len(symbols) // 8)] = np.packbits(ones, bitorder="little")
            each = np.bitwise_count(packed).astype(np.int64)
            self.levels.append((bit, packed, np.cumsum(each) - each, len(symbols) - int(each.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, before: np.ndarray) -> np.ndarray:
        """How often the symbol stands before each position."""
        start, end = np.zeros(1, dtype=np.int64), before
        for bit, packed, ahead, zeros in self.levels:
            ones = [ahead[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))) for at in (start, end)]
            start, end = [zeros + n if symbol >> bit & 1 else at - n for at, n in zip((start, end), ones, strict=True)]
        return end - start


def classes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every code point of all texts in a row, and where each text starts and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    # In UTF-8 every code point has one byte that continues no other.
    first = (raw & 0xC0) != 0x80
    edges = np.concatenate([[0], np.cumsum(first)])[offsets - offsets[0]]
    lead = raw[first]
    letter = ((lead | 0x20) >= ord("a")) & ((lead | 0x20) <= ord("z"))
    opens_text = np.zeros(len(lead) + 1, dtype=bool)
    opens_text[edges] = True
    opens_text = opens_text[:-1]
    found = np.full(len(lead), TOKEN, dtype=np.uint8)
    found[1:][letter[1:] & letter[:-1] & ~opens_text[1:]] = WITHIN
    found[1:][lead[:-1] == ord("\n")] = LINE
    found[opens_text] = LINE
    return found, edges


def cut_places(texts: pa.StringArray, draws: Sequence[np.ndarray], unit: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Units of each text, and for each draw, taken modulo one more than these, the code points before that unit."""
    found, edges = classes(texts)
    matrix = WaveletMatrix(found)

    def started(before: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(symbol, before) for symbol in STARTS[unit])

    ahead = started(edges)
    units = np.diff(ahead)
    cuts = []
    for draw in draws:
        wanted = ahead[:-1] + draw % (units + 1)
        # The first position after which more than the wanted units have started; the end if there is none.
        low, high = edges[:-1].copy(), edges[1:].copy()
        while (low < high).any():
            half = (low + high) >> 1
            enough = started(np.minimum(half + 1, len(found))) > wanted
            high = np.where((low < high) & enough, half, high)
            low = np.where((low < high) & ~enough, half + 1, low)
        cuts.append(low - edges[:-1])
    return units, cuts


def _cutter(unit: str):
    @F.arrow_udf("units long, first long, second long")
    def cut(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        parts = []
        for part in slices_by_size(pa.RecordBatch.from_arrays([text, one, other], ["text", "one", "other"]), "text", CHUNK_BYTES):
            draws = [part.column(name).to_numpy() for name in ("one", "other")]
            units, cuts = cut_places(part.column("text"), draws, unit)
            parts.append(np.stack([units, np.minimum(*cuts), np.maximum(*cuts)]))
        columns = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "first", "second"])

    return cut


def draw(seed: int, doc_id: Column, number: int) -> Column:
    """One of eight numbers below 2 to the 32nd that the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def rearrange(
    docs: DataFrame,
    unit: str = "token",
    seed: int = SEED,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The columns in ``keep``, then ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` counts the text's units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``, which has no cuts.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    draws = [draw(seed, F.col("doc_id"), number) for number in range(4)]
    cut = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], text.alias("text"), *[d.alias(f"draw{i}") for i, d in enumerate(draws)])
    cut = cut.withColumn("cut", _cutter(unit)("text", "draw0", "draw1"))
    text, first, second = F.col("text"), F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (F.col("draw2") % 100 >= 100 - plain_percent), "plain")
        .when(F.col("draw3") % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cut = cut.withColumn("form", form)
    prefix, middle = text.substr(F.lit(1), first), text.substr(first + 1, second - first)
    suffix = text.substr(second + 1, F.char_length(text))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    cuts = F.when(F.col("form") != "plain", F.struct(F.col("cut.first").alias("prefix"), (F.col("cut.second") - F.col("cut.first")).alias("middle")))
    return cut.select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)],
        F.col("cut.units").alias("n"),
        "form",
        cuts["prefix"].alias("prefix_chars"),
        cuts["middle"].alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text, read back from the output."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
        .otherwise(F.concat(pieces[2], pieces[3], pieces[1]))
    )


def digests(docs: DataFrame) -> DataFrame:
    """Every document's cuts, with digests of the output and of the text that reads back from it."""

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return rearrange(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
