"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without a regular expression. Every code point is
mapped to a class (letter, number, white space, other) through an array, and
piece starts follow from "keep or reset" transitions along the text. Such
transitions compose associatively, so one running maximum over the array finds,
for each character, where its run began. The pieces then go through pair
merging by rank; pieces met before come from a cache, and new ones are merged
together, one merge for all of them per step.

Encoding gives the token ids and the byte offset at which each token starts,
and decoding uses those offsets to place the tokens' bytes.

* A null text counts as an empty one; an empty text has no tokens.
* Repeated rows are encoded like any others, and all input columns that the
  caller names in ``keep`` are carried along.
* Texts of any length are read whole.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onomast.llm.arrow import list_column, map_arrow, ranges, slices_by_size

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
# Endings that are split off after an apostrophe that starts a piece.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
# Pieces longer than this many bytes are merged with a heap instead of in rows of a matrix.
LONG_PIECE = 40
# Distinct pieces whose merges one worker remembers.
CACHED_PIECES = 200_000
# Bytes of text encoded, and tokens decoded, at a time inside a task.
CHUNK_BYTES = 500_000
CHUNK_TOKENS = 150_000


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point, as one array.

    Letters and numbers are those of the public library's Unicode tables, which may be newer than Python's.
    """
    classes = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    single_bytes = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        # What the pattern doesn't match is left out of the result.
        members = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        for start in range(0, sys.maxunicode + 1, 1 << 14):
            block = "".join(chr(i) for i in range(start, start + (1 << 14)) if not 0xD800 <= i < 0xE000)
            found = bytes(members.encode_ordinary(block)).decode()
            classes[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = kind
    classes[WHITE_SPACE] = SPACE
    return classes


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces start in ``codes``, the code points of several texts laid end to end.

    ``text_starts`` holds the first position of each non-empty text.
    """
    n = len(codes)
    kind = code_point_classes()[codes]
    first = np.zeros(n + 1, dtype=bool)
    first[text_starts] = True
    first[n] = True
    reset = first[:n].copy()
    reset[1:] |= kind[1:] != kind[:-1]
    begins = reset.copy()
    is_space = kind == SPACE
    # The last white space of a run leaves the run if text follows: a blank joins what follows, others stand alone.
    last = np.zeros(n, dtype=bool)
    last[:-1] = is_space[:-1] & ~is_space[1:] & ~first[1:n]
    begins |= last
    joins = np.zeros(n, dtype=bool)
    joins[1:] = last[:-1] & (codes[:-1] == 0x20)
    begins &= ~joins
    # Contractions: an apostrophe that starts a piece, with its ending right behind it in the same text.
    marks = np.flatnonzero((codes == 0x27) & begins)
    if len(marks):
        # For each character the start of its text: the latest reset wins, whatever the grouping.
        origin = np.maximum.accumulate(np.where(first[:n], np.arange(n), 0))
        padded = np.concatenate([codes, np.zeros(2, dtype=codes.dtype)])
        home = np.concatenate([origin, [n, n]])
        for ending in CONTRACTIONS:
            hit = np.ones(len(marks), dtype=bool)
            for k, letter in enumerate(ending, 1):
                at = np.minimum(marks + k, n + 1)
                hit &= (padded[at] == ord(letter)) & (home[at] == origin[marks])
            found = marks[hit]
            begins[found + 1] = False
            after = found + 1 + len(ending)
            begins[after[after < n]] = True
    return np.flatnonzero(begins)


class Encoder:
    """Encodes and decodes texts with a rank file, given as the file's bytes."""

    def __init__(self, rank_file: bytes):
        ranks = {}
        for line in rank_file.splitlines():
            if line.strip():
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
        self.ranks = ranks
        size = max(ranks.values()) + 1
        by_id = [b""] * size
        for token, rank in ranks.items():
            by_id[rank] = token
        self.lengths = np.array([len(t) for t in by_id], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(by_id), dtype=np.uint8)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.size = size
        self._forget()

    @cached_property
    def pairs(self) -> dict[int, int]:
        """Ranks of merging two tokens; needed for encoding only."""
        pairs, ranks = {}, self.ranks
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        return pairs

    @cached_property
    def sorted_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The same ranks as two arrays, in order of the pairs."""
        keys = np.fromiter(self.pairs.keys(), dtype=np.int64, count=len(self.pairs))
        order = np.argsort(keys)
        return keys[order], np.fromiter(self.pairs.values(), dtype=np.int64, count=len(keys))[order]

    def _forget(self) -> None:
        self.cache: dict[str, int] = {}
        self.piece_ids = np.empty(1 << 16, dtype=np.int32)
        self.piece_from = np.empty(1 << 14, dtype=np.int64)
        self.piece_count = np.empty(1 << 14, dtype=np.int64)
        self.used = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging two tokens; the vocabulary's size where they don't merge."""
        known, ranks = self.sorted_pairs
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, ranks[at], self.size)

    def _merge_rows(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of equal length, one in each row; ids padded with -1, and their counts."""
        rows, width = raw.shape
        done = np.full((rows, width), -1, dtype=np.int64)
        counts = np.full(rows, width, dtype=np.int64)
        if width == 1:
            return self.byte_ids[raw], counts
        ids = self.byte_ids[raw]
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        live = np.arange(rows)
        while len(live):
            best = rank.argmin(axis=1)
            lowest = rank[np.arange(len(live)), best]
            stop = lowest == self.size
            if stop.any():
                done[live[stop], : ids.shape[1]] = ids[stop]
                go = ~stop
                live, ids, rank, best, lowest = live[go], ids[go], rank[go], best[go], lowest[go]
                if not len(live):
                    break
            row = np.arange(len(live))
            columns = np.arange(ids.shape[1] - 1)
            ids[row, best] = lowest
            ids = np.take_along_axis(ids, columns + (columns > best[:, None]), axis=1)
            counts[live] -= 1
            if ids.shape[1] == 1:
                done[live, :1] = ids
                break
            columns = columns[:-1]
            rank = np.take_along_axis(rank, columns + (columns >= best[:, None]), axis=1)
            left = best > 0
            rank[row[left], best[left] - 1] = self._rank(ids[row[left], best[left] - 1], ids[row[left], best[left]])
            right = best < ids.shape[1] - 1
            rank[row[right], best[right]] = self._rank(ids[row[right], best[right]], ids[row[right], best[right] + 1])
        return done, counts

    def _merge_long(self, raw: bytes) -> list[int]:
        """Merge one long piece with a heap of its neighbouring pairs."""
        ids = [int(self.byte_ids[b]) for b in raw]
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        get, size = self.pairs.get, self.size
        heap = []
        for i in range(len(ids) - 1):
            rank = get(ids[i] * size + ids[i + 1])
            if rank is not None:
                heap.append((rank, i, ids[i], ids[i + 1]))
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else -1
                if b >= 0 and (rank := get(ids[a] * size + ids[b])) is not None:
                    heapq.heappush(heap, (rank, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def _learn(self, pieces: list[str]) -> None:
        """Merge pieces not met before and remember their ids."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        flat = np.frombuffer(b"".join(raw), dtype=np.uint8)
        starts = np.cumsum(sizes) - sizes
        count = np.zeros(len(raw), dtype=np.int64)
        parts, owners = [], []
        for width in np.unique(sizes):
            who = np.flatnonzero(sizes == width)
            if width > LONG_PIECE:
                for i in who.tolist():
                    ids = self._merge_long(raw[i])
                    parts.append(np.array(ids, dtype=np.int64))
                    owners.append(np.full(len(ids), i))
                    count[i] = len(ids)
                continue
            ids, count[who] = self._merge_rows(flat[starts[who][:, None] + np.arange(width)])
            held = ids >= 0
            parts.append(ids[held])
            owners.append(np.broadcast_to(who[:, None], ids.shape)[held])
        ids, owner = np.concatenate(parts), np.concatenate(owners)
        ids = ids[np.argsort(owner, kind="stable")]
        known = len(self.cache)
        while self.used + len(ids) > len(self.piece_ids):
            self.piece_ids = np.concatenate([self.piece_ids, np.empty_like(self.piece_ids)])
        while known + len(raw) > len(self.piece_from):
            self.piece_from = np.concatenate([self.piece_from, np.empty_like(self.piece_from)])
            self.piece_count = np.concatenate([self.piece_count, np.empty_like(self.piece_count)])
        self.piece_ids[self.used : self.used + len(ids)] = ids
        self.piece_from[known : known + len(raw)] = self.used + np.cumsum(count) - count
        self.piece_count[known : known + len(raw)] = count
        self.used += len(ids)
        self.cache.update(zip(pieces, range(known, known + len(raw)), strict=True))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' token ids, the byte offset of each in its text, and each text's number of tokens."""
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        joined = "".join(texts)
        if not joined:
            return np.empty(0, np.int32), np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        text_starts = np.cumsum(sizes) - sizes
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        cuts = piece_starts(codes, text_starts[sizes > 0])
        del codes
        ends = np.append(cuts[1:], len(joined)).tolist()
        pieces = [joined[a:b] for a, b in zip(cuts.tolist(), ends, strict=True)]
        new = set(pieces).difference(self.cache)
        if new:
            if len(self.cache) + len(new) > CACHED_PIECES:
                self._forget()
                new = set(pieces)
            self._learn(list(new))
        at = np.fromiter(map(self.cache.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        per_piece = self.piece_count[at]
        ids = self.piece_ids[ranges(self.piece_from[at], per_piece)]
        # Tokens before each text: those of the pieces that start before it.
        before = np.concatenate([[0], np.cumsum(per_piece)])
        edges = before[np.searchsorted(cuts, np.append(text_starts, len(joined)))]
        counts = np.diff(edges)
        ends = np.cumsum(self.lengths[ids])
        token_starts = ends - self.lengths[ids]
        origin = np.repeat(np.append(token_starts, 0)[edges[:-1]], counts)
        return ids, (token_starts - origin).astype(np.int32), counts

    def decode(self, ids: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' bytes laid end to end, and each text's number of bytes."""
        lengths = self.lengths[ids]
        edges = np.concatenate([[0], np.cumsum(counts)])
        total = np.concatenate([[0], np.cumsum(lengths)])
        sizes = np.diff(total[edges])
        base = np.repeat(np.cumsum(sizes) - sizes, counts)
        out = np.zeros(int(sizes.sum()), dtype=np.uint8)
        out[ranges(base + offsets, lengths)] = self.bytes[ranges(self.starts[ids], lengths)]
        return out, sizes


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> Encoder:
    """The worker's encoder, built once and kept with its cache."""
    return Encoder(rank_file)


def _broadcast_ranks(df: DataFrame, path: str):
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(df: DataFrame, rank_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of each row's text: the ``keep`` columns, ``token_ids`` and ``token_offsets``.

    ``rank_path`` is a rank file on the machine that submits the job (about a
    megabyte); its bytes are broadcast.
    """
    rank_file = _broadcast_ranks(df, rank_path)
    chosen = df.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    fields = [f for f in chosen.schema.fields if f.name != "_text"]
    schema = T.StructType(
        [
            *fields,
            T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
            T.StructField("token_offsets", T.ArrayType(T.IntegerType(), False)),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file.value)
        for batch in batches:
            for part in slices_by_size(batch, "_text", CHUNK_BYTES):
                ids, offsets, counts = encoder.encode(part.column("_text").to_pylist())
                held = [part.column(f.name) for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [*held, list_column(ids, counts), list_column(offsets, counts)], names=schema.names
                )

    return map_arrow(chosen, run, schema)


def decode(df: DataFrame, rank_path: str, keep: tuple[str, ...] = ("doc_id", "token_ids")) -> DataFrame:
    """The bytes that each row's ``token_ids`` and ``token_offsets`` stand for, as ``decoded``."""
    rank_file = _broadcast_ranks(df, rank_path)
    fields = [df.schema[c] for c in keep]
    schema = T.StructType([*fields, T.StructField("decoded", T.BinaryType())])
    needed = list(dict.fromkeys([*keep, "token_ids", "token_offsets"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file.value)
        for batch in batches:
            for part in slices_by_size(batch, "token_ids", CHUNK_TOKENS):
                lists = part.column("token_ids")
                counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                out, sizes = encoder.decode(
                    lists.flatten().to_numpy(zero_copy_only=False),
                    part.column("token_offsets").flatten().to_numpy(zero_copy_only=False),
                    counts,
                )
                edges = np.concatenate([[0], np.cumsum(sizes)]).tolist()
                whole = out.tobytes()
                texts = pa.array([whole[a:b] for a, b in zip(edges, edges[1:])], type=pa.binary())
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in fields], texts], names=schema.names)

    return map_arrow(df.select(*[F.col(f"`{c}`") for c in needed]), run, schema)


def token_digests(df: DataFrame, rank_path: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of what they decode to."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode(encode(df, rank_path), rank_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
