"""Names whose usage varies: by country, and over the years.

Some labelled files say where or when a name was used, in a column of their own.
Their lines are the same evidence as the dictionary's, grouped by that column too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.functions.decisions import resolve_evidence
from onomast.functions.text import strip_ws
from onomast.operators.evidence import score_sums
from onomast.session import broadcast_if_small
from onomast.settings import DEFAULT, LABELS, Settings
from onomast.sources.scan import classified_lines, distinct_lines

# Gains closer than this are equal.
GAIN_TOLERANCE = 1e-6


def evidence_with(
    column: str, label_files: DataFrame, file_rows: DataFrame, profiles: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Valid evidence of the files that have ``column``: ``name_key``, ``label``, ``weight`` and ``value``.

    ``value`` is the line's trimmed text in that column (the first of that name), null where the line is too short.
    """
    having = profiles.where(F.col("usable") & F.array_contains("columns", column)).select(
        "file_name", F.array_position("columns", column).cast("int").alias("value_pos")
    )
    having = broadcast_if_small(having, label_files.count(), settings.broadcast_row_limit)
    rows = file_rows.join(having, "file_name").withColumn("value", strip_ws(F.try_element_at("fields", "value_pos")))
    lines = classified_lines(label_files, rows, settings, profiles).where("valid")
    return distinct_lines(lines.select("file_name", "line_no", "name_key", "label", "weight", "value"))


def _resolved(scores: list[Column], settings: Settings) -> Column:
    return resolve_evidence(*scores, settings.unisex_margin, settings.both_threshold)


def country_differences(evidence: DataFrame, dictionary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Pairs of name and country whose evidence gives another label than the name's dictionary entry.

    ``evidence`` has the country's code as ``value``; lines without one are left out.
    """
    coded = evidence.where("value <> ''").withColumn("country_code", F.upper("value"))
    scores = coded.groupBy("name_key", "country_code").agg(*score_sums(F.col("label"), F.col("weight")))
    sums = [F.col(f"{label}_score") for label in ("male", "female", "both")]
    found = scores.withColumn("_country", _resolved(sums, settings)).withColumn("country_weight", sums[0] + sums[1] + sums[2])
    return (
        found.join(dictionary.select("name_key", F.col("label").alias("stored_label"), F.col("confidence").alias("stored_confidence")), "name_key")
        .where("_country.label <> stored_label")
        .select(
            "name_key",
            "country_code",
            F.col("_country.label").alias("country_label"),
            F.col("_country.confidence").alias("country_confidence"),
            "country_weight",
            "stored_label",
            "stored_confidence",
        )
    )


def _fit(scores: list[Column]) -> Column:
    """Log-likelihood of the scores under their own shares."""
    total = sum(scores[1:], scores[0])
    return sum((F.when(w > 0, w * F.ln(w / total)).otherwise(0.0) for w in scores), F.lit(0.0))


def label_shifts(evidence: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Names whose label differs before and after the year that splits their evidence best.

    ``evidence`` has the year as ``value``; lines without four digits there are left out. A name has one row
    for each of its years, at most 10,000, whatever its number of lines, so the windows stay small.
    """
    dated = evidence.where(F.col("value").rlike("^[0-9]{4}$")).withColumn("year", F.col("value").cast("int"))
    yearly = dated.groupBy("name_key", "year").agg(*score_sums(F.col("label"), F.col("weight")))
    earlier = Window.partitionBy("name_key").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.partitionBy("name_key").orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, 0)
    sums = {f"{side}_{label}": F.sum(f"{label}_score").over(w) for side, w in (("before", earlier), ("after", onwards)) for label in LABELS}
    # The first year has nothing before it and can't be the change.
    split = yearly.select("name_key", "year", *[c.alias(k) for k, c in sums.items()]).where("before_male IS NOT NULL")
    order = ("male", "female", "both")
    before, after = ([F.col(f"{side}_{label}") for label in order] for side in ("before", "after"))
    gain = _fit(before) + _fit(after) - _fit([a + b for a, b in zip(before, after, strict=True)])
    split = split.withColumn("gain", gain)
    best = F.max("gain").over(Window.partitionBy("name_key"))
    near = split.withColumn("_best", best).where(F.col("gain") > F.col("_best") - GAIN_TOLERANCE)
    first = near.groupBy("name_key").agg(F.min_by(F.struct("year", "gain", *sums), "year").alias("_s")).select("name_key", "_s.*")
    return (
        first.withColumns({"_before": _resolved(before, settings), "_after": _resolved(after, settings)})
        .where("_before.label <> _after.label")
        .select(
            "name_key",
            F.col("year").alias("change_year"),
            "gain",
            F.col("_before.label").alias("before_label"),
            F.col("_after.label").alias("after_label"),
            F.col("_before.confidence").alias("before_confidence"),
            F.col("_after.confidence").alias("after_confidence"),
            (before[0] + before[1] + before[2]).alias("before_weight"),
            (after[0] + after[1] + after[2]).alias("after_weight"),
        )
    )
