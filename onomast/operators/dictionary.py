"""The weighted name dictionary and the views derived from it.

The dictionary has one row per name key: the summed evidence weight per
class, the sources that gave it, and a stored label with its confidence. It
is built in two hash aggregations with map-side combining:

1. repeated deliveries of a line are collapsed on (file_name, line_no); the
   name key is computed per line before this shuffle, in the scan stage,
   where the work spreads over every input split;
2. the keys are grouped into the three class scores and the OR-ed
   provenance bits; a key holding a large share of the lines is combined on
   every task before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.functions.decisions import resolve_evidence, shares
from onomast.operators.evidence import score_sums, source_name
from onomast.operators.ranking import row_number_by
from onomast.settings import DEFAULT, LABELS, ROUTE_DICTIONARY, ROUTE_MIXED, ROUTE_MODEL, Settings
from onomast.sources.scan import classified_lines, distinct_lines

DICTIONARY_SCHEMA = (
    "name_key string, label string, weight double, source string, male_score double, "
    "female_score double, both_score double, confidence double"
)
DICTIONARY_COLUMNS = [f.strip().split(" ")[0] for f in DICTIONARY_SCHEMA.split(",")]


def resolve_scores(scores: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Dictionary rows from per-key scores and provenance bits."""
    total = F.col("male_score") + F.col("female_score") + F.col("both_score")
    scored = scores.withColumn("weight", total).filter(F.col("weight") > 0)
    decision = resolve_evidence(
        F.col("male_score"), F.col("female_score"), F.col("both_score"), settings.unisex_margin, settings.both_threshold
    )
    scored = scored.withColumn("_d", decision)
    return scored.select(
        "name_key",
        F.col("_d.label").alias("label"),
        "weight",
        source_name(F.col("source_bits")).alias("source"),
        "male_score",
        "female_score",
        "both_score",
        F.col("_d.confidence").alias("confidence"),
    )


def dictionary_from_lines(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Build the dictionary from classified lines (see :mod:`onomast.sources.scan`)."""
    # Lines with an empty key are dropped after grouping, as one group: a
    # filter on the key before grouping would be pushed under the projection
    # and evaluate the key's regular expressions twice per line.
    candidates = lines.filter(F.col("candidate"))
    once = distinct_lines(candidates.select("file_name", "line_no", "name_key", "label", "weight", "source_bit"))
    scores = once.groupBy("name_key").agg(
        *score_sums(F.col("label"), F.col("weight")), F.bit_or("source_bit").alias("source_bits")
    )
    keep = F.when(F.col("name_key") != "", F.col("male_score") + F.col("female_score") + F.col("both_score"))
    return resolve_scores(scores.filter(F.coalesce(keep, F.lit(0.0)) > 0), settings)


def build_dictionary(label_files: DataFrame, file_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Consolidate all usable labelled files into the weighted dictionary."""
    return dictionary_from_lines(classified_lines(label_files, file_rows, settings), settings)


def empty_dictionary(spark) -> DataFrame:
    return spark.createDataFrame([], DICTIONARY_SCHEMA)


def score_shares(dictionary: DataFrame) -> DataFrame:
    """Each entry's three scores as shares of their total."""
    m, f, b = shares(F.col("male_score"), F.col("female_score"), F.col("both_score"))
    return dictionary.select("name_key", m.alias("male_share"), f.alias("female_share"), b.alias("both_share"))


def resolve_pivot(pivot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stored label and confidence of every pivoted key."""
    d = resolve_evidence(
        F.col("male_score"), F.col("female_score"), F.col("both_score"), settings.unisex_margin, settings.both_threshold
    )
    return pivot.select("name_key", d.label.alias("label"), d.confidence.alias("confidence"))


def names_by_weight(dictionary: DataFrame) -> DataFrame:
    """Entries ranked from heaviest to lightest; ties in weight by key."""
    ranked = row_number_by(
        dictionary.select("name_key", "weight", "label", "confidence"),
        [],
        [F.col("weight").desc(), F.col("name_key").asc()],
        name="rank",
    )
    return ranked.select(F.col("rank").cast("bigint"), "name_key", "weight", "label", "confidence")


def class_distribution(frames: dict[str, DataFrame], weight: str | None = None) -> DataFrame:
    """Count (or summed weight) and share of each label per stage, absent labels as 0.

    ``frames`` maps a stage name to a frame with a ``label`` column.
    """
    spark = next(iter(frames.values())).sparkSession
    parts = []
    for stage, frame in frames.items():
        value = F.sum(weight).alias("value") if weight else F.count(F.lit(1)).alias("value")
        parts.append(frame.groupBy("label").agg(value).withColumn("stage", F.lit(stage)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    grid = spark.createDataFrame(
        [(s, i, lab, j) for i, s in enumerate(frames) for j, lab in enumerate(LABELS)],
        "stage string, _stage int, label string, _order int",
    )
    full = grid.join(counts, ["stage", "label"], "left").withColumn(
        "value", F.coalesce(F.col("value"), F.lit(0) if weight is None else F.lit(0.0))
    )
    totals = full.groupBy("stage").agg(F.sum("value").alias("_total"))
    full = full.join(totals, "stage")
    share = F.when(F.col("_total") > 0, F.col("value") / F.col("_total")).otherwise(F.lit(0.0))
    return full.withColumn("share", share.cast("double")).orderBy("_stage", "_order").drop("_stage", "_order", "_total")


def class_counts(dictionary: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Count and share of each label in the dictionary and in the evaluation set."""
    out = class_distribution({"dictionary": dictionary, "evaluation": evaluation.select(F.col("truth").alias("label"))})
    return out.select("stage", "label", F.col("value").cast("bigint").alias("count"), "share")


def class_weights(dictionary: DataFrame) -> DataFrame:
    """Evidence weight and weight share of each label in the dictionary."""
    out = class_distribution({"dictionary": dictionary}, weight="weight")
    return out.select("label", F.col("value").cast("double").alias("weight"), "share")


def is_hard(settings: Settings = DEFAULT) -> Column:
    """Entries with weak confidence or the ambiguous label."""
    bar = min(1.0, settings.min_confidence + settings.confidence_buffer)
    return (F.col("confidence") < F.lit(bar)) | (F.col("label") == "both")


def hard_examples(dictionary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Flag the entries that a model must learn most."""
    return dictionary.select("name_key", "label", "confidence", is_hard(settings).alias("hard"))


def label_index(dictionary: DataFrame) -> DataFrame:
    """Model class index of each label present: its position in alphabetical order."""
    labels = dictionary.select("label").distinct()
    order = Window.orderBy("label")
    return labels.select("label", (F.row_number().over(order) - 1).cast("int").alias("index"))


def dictionary_changes(old: DataFrame, new: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Names whose label or scoring route differs between two dictionaries.

    ``change`` is ``added``, ``removed`` or ``changed``; the ``old_`` and ``new_``
    columns hold each side's label, route, confidence and weight.
    """

    def side(dictionary: DataFrame, prefix: str) -> DataFrame:
        names = [F.col(c).alias(f"{prefix}_{c}") for c in ("label", "confidence", "weight")]
        return dictionary.select("name_key", *names)

    def route(prefix: str) -> Column:
        confidence = F.col(f"{prefix}_confidence")
        strong = F.when(confidence >= settings.min_confidence, ROUTE_DICTIONARY).otherwise(ROUTE_MIXED)
        return F.when(confidence.isNull(), ROUTE_MODEL).otherwise(strong)

    both = side(old, "old").join(side(new, "new"), "name_key", "full")
    both = both.withColumns({"old_route": route("old"), "new_route": route("new")})
    change = F.when(F.col("old_label").isNull(), "added").when(F.col("new_label").isNull(), "removed").otherwise("changed")
    fields = [f"{prefix}_{c}" for c in ("label", "route", "confidence", "weight") for prefix in ("old", "new")]
    moved = ~F.col("old_label").eqNullSafe(F.col("new_label")) | (F.col("old_route") != F.col("new_route"))
    return both.where(moved).select("name_key", change.alias("change"), *fields)


def file_influence(observations: DataFrame, files: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """What the dictionary would lose without each of ``files`` (``file_name``).

    The other files' evidence on a name is summed up without the file's own, not
    found by subtraction, so that small weights beside large ones stay exact. A
    name has one row per file here, however many lines hold it.
    """
    scores = ["male_score", "female_score", "both_score"]
    own = observations.groupBy("file_name", "name_key").agg(*score_sums(F.col("label"), F.col("weight")))
    ahead = Window.partitionBy("name_key").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    behind = Window.partitionBy("name_key").orderBy(F.desc("file_name")).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0.0)
    others = {f"other_{c}": F.coalesce(F.sum(c).over(ahead), none) + F.coalesce(F.sum(c).over(behind), none) for c in scores}
    rest = [F.col(c) for c in others]
    limits = (settings.unisex_margin, settings.both_threshold)
    label = resolve_evidence(*[F.col(c) + F.col(f"other_{c}") for c in scores], *limits).label
    lost = rest[0] + rest[1] + rest[2] <= 0
    per_file = (
        own.withColumns(others)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.count_if(lost).alias("lost_keys"),
            F.count_if(~lost & (label != resolve_evidence(*rest, *limits).label)).alias("changed_labels"),
            F.sum(F.col("male_score") + F.col("female_score") + F.col("both_score")).alias("file_weight"),
        )
    )
    joined = files.select("file_name").join(per_file, "file_name", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("keys", "lost_keys", "changed_labels")]
    # One row per file, so an unpartitioned window is cheap.
    share = F.coalesce(F.try_divide("file_weight", F.sum("file_weight").over(Window.partitionBy())), none)
    return joined.select("file_name", *counts, share.alias("weight_share"))


def _without_accents(name: Column) -> Column:
    """The name in canonical decomposition, without nonspacing marks; Spark has no such function."""

    def fold(names: pd.Series) -> pd.Series:
        apart = names.str.normalize("NFD")
        return apart.map(lambda text: "".join(c for c in text if unicodedata.category(c) != "Mn"))

    return F.pandas_udf(fold, "string")(name)


def split_spellings(dictionary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Entries that differ only in accents, with the label that their evidence gives together."""
    pooled = (
        dictionary.withColumn("folded_key", _without_accents(F.col("name_key")))
        .groupBy("folded_key")
        .agg(
            F.sort_array(F.collect_list("name_key")).alias("spellings"),
            (F.min("label") != F.max("label")).alias("labels_differ"),
            *[F.sum(c).alias(c) for c in ("weight", "male_score", "female_score", "both_score")],
        )
        .where(F.size("spellings") > 1)
    )
    decision = resolve_evidence(
        F.col("male_score"), F.col("female_score"), F.col("both_score"), settings.unisex_margin, settings.both_threshold
    )
    return pooled.select(
        "folded_key", "spellings", "labels_differ", "weight", decision.label.alias("pooled_label"), decision.confidence.alias("pooled_confidence")
    )
