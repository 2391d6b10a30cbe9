"""Language of a text: known words by their frequency in each language, unknown ones by their letters.

A word that is common enough in some language scores by the logarithm of its
frequency in each. For any other word, each position scores by the longest
known character n-gram that starts there, from five characters down to one, and
the word by the mean over its positions. A language's score is the sum over all
words of the text and the language's own frequency; the scores become chances
that add up to one.

Frequencies are counted over all labelled texts. An item is known if it makes up
at least ``rarest`` of the items of its kind in a language, so no more than
1 / ``rarest`` of each kind are known per language, however large the corpus is.

* Null texts, and texts without a letter, are ``und`` with score 0. So is every text
  if no labelled text holds a letter.
* Of equal chances the alphabetically first language wins.
* Repeated rows count as often as they stand there, and are judged alike. Extra columns are carried along.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from onomast.llm.arrow import map_arrow, slices_by_size
from onomast.session import new_run_dir, write_table

UNDETERMINED = "und"
RAREST = 1e-5
LONGEST = 5
CHUNK_BYTES = 2_000_000
# Words that a task counts before it hands them on.
HELD_WORDS = 200_000
# Runs of letters, among which may be numerals such as exponents.
_RUN = re.compile(r"[^\W\d_]+")


def words(text: str) -> Counter[str]:
    """The words of a text in lower case, with their counts."""
    return _letters_only(Counter(_RUN.findall(text.lower())))


def _letters_only(runs: Counter[str]) -> Counter[str]:
    for run in [r for r in runs if not r.isalpha()]:
        n = runs.pop(run)
        for word in "".join(c if c.isalpha() else " " for c in run).split():
            runs[word] += n
    return runs


def grams(found: list[str]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Character n-grams of words whose ends are marked by blanks.

    First which word each position belongs to, then for each size the key of the
    n-gram that starts at each position, or 0 if the word has none there. Keys are
    64-bit hashes.
    """
    text = f" {' '.join(found)} ".encode("utf-32-le", "surrogatepass")
    letters = np.frombuffer(text, dtype="<u4").astype(np.uint64)
    blank = letters == ord(" ")

    def keys() -> Iterator[np.ndarray]:
        key, inside = np.zeros(len(letters), dtype=np.uint64), np.ones(len(letters), dtype=bool)
        for size in range(1, LONGEST + 1):
            starts = max(0, len(letters) - size + 1)
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
            key[:starts] += letters[size - 1 :] + np.uint64(1)
            inside[starts:] = False
            if size > 2:
                inside[:starts] &= ~blank[size - 2 : -1]
            yield np.where(inside & ~blank if size == 1 else inside, key, np.uint64(0))

    return np.cumsum(blank) - 1, keys()


def count_words(labelled: DataFrame) -> DataFrame:
    """``lang``, ``item`` and ``n``: how often each word stands in the texts of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Counter] = defaultdict(Counter)

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, runs in held.items():
                found = _letters_only(runs)
                columns = [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "item", "n"])
            held.clear()

        for batch in batches:
            for part in slices_by_size(batch, "text", CHUNK_BYTES):
                for lang, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    held[lang].update(_RUN.findall(text.lower()))
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from flushed()
        yield from flushed()

    return map_arrow(labelled, run, "lang string, item string, n long").groupBy("lang", "item").agg(F.sum("n").alias("n"))


def count_grams(counted: DataFrame) -> DataFrame:
    """``lang``, ``size``, ``item`` (the key) and ``n``: the n-grams of the counted words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "item", CHUNK_BYTES):
                langs, counts = part.column("lang").dictionary_encode(), part.column("n").to_numpy()
                which = langs.indices.to_numpy()
                word_of, keys = grams(part.column("item").to_pylist())
                for size, key in enumerate(keys, 1):
                    at = np.flatnonzero(key)
                    found, place = np.unique(key[at], return_inverse=True)
                    sums = np.bincount(place * len(langs.dictionary) + which[word_of[at]], weights=counts[word_of[at]])
                    pairs = np.flatnonzero(sums)
                    items, lang = np.divmod(pairs, len(langs.dictionary))
                    columns = [langs.dictionary.take(pa.array(lang)), pa.array(np.full(len(pairs), size, dtype=np.int32)), pa.array(found[items].view(np.int64)), pa.array(sums[pairs].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "item", "n"])

    partial = map_arrow(counted.select("lang", "item", "n"), run, "lang string, size int, item long, n long")
    return partial.groupBy("lang", "size", "item").agg(F.sum("n").alias("n"))


def _common(counted: DataFrame, totals: dict[str, int], languages: list[str], rarest: float) -> tuple[pa.Array, np.ndarray]:
    """The items that are common enough in some language, and their logarithmic frequency in each."""
    total = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, float(n))])
    items = counted.groupBy("item").agg(
        F.max(F.col("n") / total[F.col("lang")]).alias("share"),
        *[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)],
    )
    item, *counts = items.where(F.col("share") >= rarest).drop("share").toArrow().combine_chunks().columns
    sums = np.array([totals.get(lang, 0) for lang in languages], dtype=float)
    frequency = (np.stack([c.to_numpy() for c in counts], axis=1) + 0.5) / (sums + 1)
    return item, np.log(frequency).astype(np.float32)


@dataclass
class LanguageModel:
    """Logarithmic frequencies per language: of the languages, known words, and known n-grams by size."""

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    word_scores: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray]]

    def by_letters(self, unseen: list[str]) -> np.ndarray:
        """Unknown words' scores: the mean over their positions of the longest known n-gram's."""
        word_of, keys = grams(unseen)
        score = np.zeros((len(word_of), len(self.languages)), dtype=np.float32)
        hit = np.zeros(len(word_of), dtype=bool)
        for key, (known, scores) in zip(keys, self.grams, strict=True):
            if len(known):
                place = np.minimum(np.searchsorted(known, key), len(known) - 1)
                found = np.flatnonzero((known[place] == key) & (key > 0))
                score[found] = scores[place[found]]
                hit[found] = True
        sums = [np.bincount(word_of[hit], weights=column[hit], minlength=len(unseen) + 1)[: len(unseen)] for column in score.T]
        return np.stack(sums, axis=1) / np.maximum(np.bincount(word_of[hit], minlength=len(unseen) + 1)[: len(unseen), None], 1)

    def judge(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text, and its chance."""
        found = [words(text or "") for text in texts]
        every = list(set().union(*found))
        if not every or not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        place = np.array([self.words.get(w, -1) for w in every])
        scores = np.empty((len(every), len(self.languages)))
        scores[place >= 0] = self.word_scores[place[place >= 0]]
        unseen = np.flatnonzero(place < 0)
        if len(unseen):
            scores[unseen] = self.by_letters([every[i] for i in unseen])
        at = {word: i for i, word in enumerate(every)}
        judged = []
        for counts in found:
            if not counts:
                judged.append((UNDETERMINED, 0.0))
                continue
            # In a fixed order, so that equal texts get equal sums.
            rows = np.fromiter(map(at.__getitem__, counts), dtype=np.int64, count=len(counts))
            total = self.prior + np.fromiter(counts.values(), dtype=float, count=len(counts)) @ scores[rows]
            chance = np.exp(total - total.max())
            best = int(total.argmax())
            judged.append((self.languages[best], float(chance[best] / chance.sum())))
        return judged


def fit(docs: DataFrame, rarest: float = RAREST) -> LanguageModel:
    """Learn from all documents (``text`` and ``lang``) that have a language."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), "text")
    folder = new_run_dir(docs.sparkSession, "language")
    counted = write_table(count_words(labelled), f"{folder}/words")
    by_letters = write_table(count_grams(counted), f"{folder}/grams")
    # One row for each language and size.
    sums = counted.withColumn("size", F.lit(0)).drop("item").unionByName(by_letters.drop("item")).groupBy("size", "lang").agg(F.sum("n").alias("n")).collect()
    totals = [{r.lang: r.n for r in sums if r.size == size} for size in range(LONGEST + 1)]
    languages = sorted(totals[0])
    if not languages:
        return LanguageModel([], np.zeros(0), {}, np.zeros((0, 0)), [])
    items, word_scores = _common(counted, totals[0], languages, rarest)
    known = []
    for size in range(1, LONGEST + 1):
        keys, scores = _common(by_letters.where(F.col("size") == size), totals[size] or {"": 0}, languages, rarest)
        keys = keys.to_numpy().view(np.uint64)
        order = np.argsort(keys)
        known.append((keys[order], scores[order]))
    prior = np.array([totals[0][lang] for lang in languages], dtype=float)
    return LanguageModel(languages, np.log(prior / prior.sum()), {w: i for i, w in enumerate(items.to_pylist())}, word_scores, known)


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """The documents with two more columns (or these replaced): the likeliest language and its chance."""
    docs = docs.drop(language, score)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema.fields, StructField(language, StringType()), StructField(score, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "text", CHUNK_BYTES):
                names, chances = zip(*sent.value.judge(part.column("text").to_pylist()), strict=True)
                columns = [*part.columns, pa.array(names, pa.string()), pa.array(chances, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, language, score])

    return map_arrow(docs, run, schema)


def held_out_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document, learned from those not held out."""
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
