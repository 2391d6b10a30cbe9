"""Toxicity scores from a learned lexicon that also catches misspellings.

Labelled documents give a lexicon: word stems that occur in toxic documents and
hardly ever in clean ones. Its trie is intersected with Levenshtein automata, so
one automaton reads a word and says which stem it starts with, or which one it
misspells. Words joined by apostrophes, hyphens or slashes are read one by one too. Each hit gets a context score from the words around it: quotation
marks and words of reporting speak for a quotation, direct address for abuse.
A logistic model turns a document's hits into a score from 0 to 1.

The lexicon and the model are fitted on at most ``MAX_TOXIC`` toxic and
``MAX_CLEAN`` clean labelled documents, drawn by a hash of the id; scoring covers
every document and its whole text.

* Null and empty texts have no hits and get the score of a document without any.
* Labels that are null are ignored; of conflicting labels of one document, toxic holds.
* Without labels of both kinds, every score is 0.
* Repeated rows score alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onomast.llm.arrow import map_arrow, slices_by_size
from onomast.session import new_run_dir, write_table

MAX_TOXIC = 8000
MAX_CLEAN = 16000
# Evidence (log-likelihood ratio) and toxic documents that a stem needs.
MIN_EVIDENCE = 25.0
MIN_DOCUMENTS = 4
SHORTEST_STEM = 4
LONGEST_STEM = 24
WINDOW = 6
QUOTES = "\"'“”„«»‘’‹›"
# Words that report what others said, and words that address the reader.
REPORTING = frozenset("said says wrote called word term quote quoted quoting sagte schrieb wort zitat dijo escribió palabra cita dit écrit mot citation".split())
ADDRESS = frozenset("you your you're du dich dein ihr tú tu te eres toi vous ton".split())
WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 150_000
CHUNK_BYTES = 2_000_000
# Where the model's weights start from: few labels move them little.
PRIOR = np.array([-5.0, 0.7, 0.9, 0.3, 1.0])


def allowed_errors(stem: str) -> int:
    return 0 if len(stem) < 5 else 1 if len(stem) < 8 else 2


class LexiconAutomaton:
    """The lexicon's trie intersected with Levenshtein automata, made deterministic as words are read.

    A state is a set of (trie node, errors so far). A word is an exact hit when
    it starts with a stem, whatever its ending; a misspelling must match a stem
    as a whole, within the errors that the stem's length allows.
    """

    def __init__(self, stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.stem_at: dict[int, int] = {}
        self.budget = [0]
        for number, stem in enumerate(stems):
            node = 0
            self.budget[0] = max(self.budget[0], allowed_errors(stem))
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.budget.append(0)
                node = self.children[node][letter]
                self.budget[node] = max(self.budget[node], allowed_errors(stem))
            self.stem_at[node] = number
        self.stems = stems
        self.sets: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.exact: list[int] = []
        self.final: list[tuple[int, int]] = []
        self.start = self._number({(0, 0)})

    def _number(self, nodes: set[tuple[int, int]]) -> int:
        best: dict[int, int] = {}
        todo = list(nodes)
        while todo:
            node, errors = todo.pop()
            if errors > self.budget[node] or best.get(node, 99) <= errors:
                continue
            best[node] = errors
            todo += [(child, errors + 1) for child in self.children[node].values()]
        key = frozenset(best.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            ends = [(e, self.stem_at[n]) for n, e in key if n in self.stem_at and e <= allowed_errors(self.stems[self.stem_at[n]])]
            self.exact.append(max((s for e, s in ends if e == 0), default=-1))
            self.final.append(min(ends, default=(-1, -1)))
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, errors in self.sets[state]:
            for other, child in self.children[node].items():
                after.add((child, errors + (other != letter)))
            after.add((node, errors + 1))
        self.moves[state][letter] = found = self._number(after)
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """(stem, errors) of the hit, or none."""
        state = self.start
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if self.exact[state] >= 0:
                return self.exact[state], 0
            if not self.sets[state]:
                return None
        errors, stem = self.final[state]
        return (stem, errors) if stem >= 0 else None


def context_score(tokens: list[str], at: int) -> float:
    """How much a hit counts: 1 for plain use, down to 0.1 for a clear quotation."""
    before, after = tokens[max(0, at - WINDOW) : at + 1], tokens[at : at + WINDOW + 1]
    opened = any(t[0] in QUOTES for t in before)
    closed = any(t.rstrip(".,;:!?")[-1:] in QUOTES for t in after if t.rstrip(".,;:!?"))
    near = {t.strip(QUOTES + ".,;:!?") for t in before + after}
    quotation = 0.6 * (opened and closed) + 0.3 * bool(near & REPORTING) - 0.3 * bool(near & ADDRESS)
    return 1.0 - min(0.9, max(0.0, quotation))


@dataclass
class ToxicityModel:
    """A fitted lexicon with a weight for each stem, and the logistic model over a document's hits."""

    weights: dict[str, float] = field(default_factory=dict)
    coefficients: np.ndarray | None = None

    def reader(self) -> "Reader":
        return Reader(self.weights)

    def score(self, features: np.ndarray) -> np.ndarray:
        if self.coefficients is None:
            return np.zeros(len(features))
        return 1 / (1 + np.exp(-np.clip(features @ self.coefficients, -500, 500)))


class Reader:
    """Finds a lexicon's hits in texts; remembers the words it has read."""

    def __init__(self, weights: dict[str, float]):
        self.automaton = LexiconAutomaton(list(weights))
        self.worth = list(weights.values())
        self.cache: dict[str, tuple[int, int] | None] = {}

    def _match(self, token: str) -> tuple[int, int] | None:
        """The hit of a token as a whole, else the best one of the words in it."""
        hit = self.automaton.match(token)
        if hit or token.isalpha():
            return hit
        return min(filter(None, map(self.automaton.match, WORD.findall(token))), key=lambda found: found[1], default=None)

    def hits(self, tokens: list[str]) -> list[tuple[int, int, int]]:
        """(position, stem, errors) of every hit."""
        cache, match = self.cache, self._match
        new = set(tokens).difference(cache)
        if len(cache) + len(new) > CACHED_WORDS:
            cache.clear()
            new = set(tokens)
        for token in new:
            if token[0].isalnum() and token[-1].isalnum():
                cache[token] = match(token)
                continue
            start, end = 0, len(token)
            while start < end and not token[start].isalnum():
                start += 1
            while end > start and not token[end - 1].isalnum():
                end -= 1
            cache[token] = match(token[start:end]) if end > start else None
        found = list(map(cache.__getitem__, tokens))
        if found.count(None) == len(found):
            return []
        return [(i, *hit) for i, hit in enumerate(found) if hit]

    def features(self, text: str | None) -> list[float]:
        tokens = (text or "").lower().split()
        total, most, stems = 0.0, 0.0, set()
        for at, stem, errors in self.hits(tokens):
            worth = self.worth[stem] * 0.6**errors * context_score(tokens, at)
            total += worth
            most = max(most, worth)
            stems.add(stem)
        return [1.0, math.log1p(total), min(5.0, 100 * total / (len(tokens) + 20)), math.sqrt(len(stems)), most]


def _sketch(words: list[str]) -> int:
    """Equal for most near copies of a text: the smallest hash of its four-word runs."""
    return min((hash(tuple(words[i : i + 4])) for i in range(max(1, len(words) - 3))), default=0) if words else 0


def _document_stems(text: str) -> set[str]:
    found = set()
    for word in set(WORD.findall(text.lower())):
        found.update(word[:n] for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))
    return found


def _stem_counts(examples: DataFrame) -> DataFrame:
    """``stem`` with the numbers of toxic and clean documents that have a word starting with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "text", CHUNK_BYTES):
                counts = (Counter(), Counter())
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                    counts[toxic].update(_document_stems(text))
                stems = list(counts[0].keys() | counts[1].keys())
                columns = [pa.array(stems, type=pa.string())]
                columns += [pa.array([counts[k][s] for s in stems], type=pa.int64()) for k in (1, 0)]
                yield pa.RecordBatch.from_arrays(columns, names=["stem", "toxic", "clean"])

    found = map_arrow(examples.select("text", "toxic"), run, "stem string, toxic long, clean long")
    return found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a stem's counts against the same rate in both classes."""
    total, with_stem = all_toxic + all_clean, toxic + clean
    cells = [
        (toxic, with_stem * all_toxic / total),
        (clean, with_stem * all_clean / total),
        (all_toxic - toxic, (total - with_stem) * all_toxic / total),
        (all_clean - clean, (total - with_stem) * all_clean / total),
    ]
    return 2 * sum(n * math.log(n / expected) for n, expected in cells if n > 0)


def _choose(counts: list[tuple[str, int, int]], all_toxic: int, all_clean: int) -> dict[str, float]:
    """The strongest stems, none being the start of another, with their log-odds."""
    ranked = sorted(((_evidence(t, c, all_toxic, all_clean), len(s), s, t, c) for s, t, c in counts), reverse=True)
    chosen: dict[str, float] = {}
    starts: set[str] = set()
    for evidence, _, stem, toxic, clean in ranked:
        if evidence < MIN_EVIDENCE:
            break
        if stem in starts or any(stem[:n] in chosen for n in range(SHORTEST_STEM, len(stem))):
            continue
        chosen[stem] = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))
        starts.update(stem[:n] for n in range(SHORTEST_STEM, len(stem) + 1))
    return chosen


def _fit(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near ``PRIOR``."""
    at = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ at, -500, 500)))
        slope = features.T @ (weight * (p - toxic)) + 0.3 * (at - PRIOR)
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.3 * np.eye(len(at))
        step = np.linalg.solve(curve, slope)
        at = at - step * min(1.0, 3.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return at


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic``) marks."""
    marked = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel()
    share = {1: min(1.0, MAX_TOXIC / sizes[1]), 0: min(1.0, MAX_CLEAN / sizes[0])}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.when(F.col("toxic") == 1, share[1] * 1e6).otherwise(share[0] * 1e6)
    chosen = marked.where(drawn).withColumnRenamed("doc_id", "_doc")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc")).select("text", "toxic")

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [_sketch(t.lower().split()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, type=pa.int64())], names=["text", "toxic", "sketch"])

    examples = write_table(map_arrow(found, sketched, "text string, toxic int, sketch long"), f"{new_run_dir(docs.sparkSession, 'toxicity')}/examples")
    single = examples.dropDuplicates(["toxic", "sketch"])
    classes = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count_distinct("sketch").alias("n")).collect()}
    if not classes.get(0) or not classes.get(1):
        return ToxicityModel()
    counts = _stem_counts(single).where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("toxic") / classes[1] > 5 * F.col("clean") / classes[0]))
    weights = _choose([tuple(r) for r in counts.collect()], classes[1], classes[0])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(weights)
        for batch in batches:
            rows = [reader.features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, type=pa.list_(pa.float64()))], names=["toxic", "features"])

    rows = map_arrow(examples.select("text", "toxic"), measured, "toxic int, features array<double>").collect()
    toxic = np.array([r["toxic"] for r in rows], dtype=float)
    features = np.array([r["features"] for r in rows])
    return ToxicityModel(weights, _fit(features, toxic, np.where(toxic == 1, 1 / share[1], 1 / share[0])))


def score(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """All columns of ``docs`` and the document's score, in ``column`` (a name that ``docs`` lacks)."""
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = model.reader()
        for batch in batches:
            for part in slices_by_size(batch, "text", CHUNK_BYTES):
                features = np.array([reader.features(t) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(features))], names=schema.names)

    return map_arrow(docs, run, schema)


def held_out_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of the first of ``folds`` parts.

    ``doc_id``, ``held_out`` (in that part), ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    model = fit(docs, labels.where(~held_out))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
