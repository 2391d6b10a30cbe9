"""Aggregations of evidence lines into scores, provenance and row audits.

All groupings are hash aggregations with a partial (map-side) step, so a name
that holds a large share of the rows is collapsed on every task before the
shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.settings import LABELS, SOURCE_BITS, SOURCE_UCI, SOURCE_WGND
from onomast.sources.scan import KIND_BLANK, KIND_DATA, KIND_HEADER, distinct_lines

SCORE_COLUMNS = tuple(f"{label}_score" for label in LABELS)


def score_sums(label: Column, weight: Column, prefix: str = "", suffix: str = "_score") -> list[Column]:
    """Zero-filled sum of weight per class, as aggregate expressions."""
    return [
        F.sum(F.when(label == lab, weight).otherwise(F.lit(0.0))).alias(f"{prefix}{lab}{suffix}") for lab in LABELS
    ]


def source_name(bits: Column) -> Column:
    """Provenance text of OR-ed source bits."""
    uci, wgnd = SOURCE_BITS[SOURCE_UCI], SOURCE_BITS[SOURCE_WGND]
    return (
        F.when(bits == uci | wgnd, F.lit("Both"))
        .when(bits == wgnd, F.lit(SOURCE_WGND))
        .when(bits == uci, F.lit(SOURCE_UCI))
        .otherwise(F.lit("Unknown"))
    )


def weighted_evidence(observations: DataFrame) -> DataFrame:
    """Summed weight per (name_key, label) across all files."""
    return observations.groupBy("name_key", "label").agg(F.sum("weight").alias("weight"))


def pivot_scores(evidence: DataFrame) -> DataFrame:
    """One row per name_key with its three class scores, zero-filled, and their total."""
    wide = evidence.groupBy("name_key").agg(*score_sums(F.col("label"), F.col("weight")))
    total = F.col("male_score") + F.col("female_score") + F.col("both_score")
    return wide.withColumn("total", total)


def merge_scores(observations: DataFrame) -> DataFrame:
    """Per-source score tables combined by name_key, an absent side counting as zero.

    A full outer join of the two pivots is the same as one grouping with the
    source folded into the conditional sums, which needs a single shuffle for
    any number of sources.
    """
    aggs = []
    for source, prefix in ((SOURCE_UCI, "uci_"), (SOURCE_WGND, "wgnd_")):
        from_source = F.col("source_bit") == SOURCE_BITS[source]
        for lab in LABELS:
            aggs.append(
                F.sum(F.when(from_source & (F.col("label") == lab), F.col("weight")).otherwise(F.lit(0.0))).alias(
                    f"{prefix}{lab}"
                )
            )
    wide = observations.groupBy("name_key").agg(*aggs)
    return wide.select(
        "name_key",
        *[f"{p}{lab}" for p in ("uci_", "wgnd_") for lab in LABELS],
        *[(F.col(f"uci_{lab}") + F.col(f"wgnd_{lab}")).alias(f"{lab}_score") for lab in LABELS],
    )


def source_provenance(observations: DataFrame) -> DataFrame:
    """Which sources gave valid evidence for each name_key."""
    bits = observations.groupBy("name_key").agg(F.bit_or("source_bit").cast("int").alias("source_bits"))
    return bits.withColumn("source", source_name(F.col("source_bits")))


def union_sources(observations: DataFrame) -> DataFrame:
    """Per-file grouped evidence, stacked without removing repeats across files."""
    return observations.groupBy("file_name", "name_key", "label").agg(F.sum("weight").alias("weight"))


def _label_bit(label: Column) -> Column:
    out = F.lit(0)
    for i, lab in enumerate(LABELS):
        out = F.when(label == lab, F.lit(1 << i)).otherwise(out)
    return out


def row_accounting(lines: DataFrame, usable: DataFrame) -> DataFrame:
    """Row audit per usable file: raw, scanned, valid and grouped rows, keys and weight.

    ``lines`` are classified lines (repeats allowed); ``usable`` lists the
    usable files so that a file without data lines still gets a row of zeros.
    Lines are first reduced to (file, key) with a bitmask of the labels seen,
    so distinct keys and distinct (key, label) pairs come from plain sums
    instead of several distinct-count aggregations.
    """
    lines = distinct_lines(
        lines.select("file_name", "line_no", "kind", "valid", "name_key", "label", "weight")
    )
    not_header_blank = ~F.col("kind").isin(KIND_HEADER, KIND_BLANK)
    per_key = lines.groupBy("file_name", F.when(F.col("valid"), F.col("name_key")).alias("key")).agg(
        F.count_if(not_header_blank).alias("raw_rows"),
        F.count_if(F.col("kind") == KIND_DATA).alias("scanned_rows"),
        F.count_if(F.col("valid")).alias("valid_rows"),
        F.bit_or(F.when(F.col("valid"), _label_bit(F.col("label"))).otherwise(F.lit(0))).alias("mask"),
        F.sum(F.when(F.col("valid"), F.col("weight"))).alias("weight"),
    )
    has_key = F.col("key").isNotNull()
    per_file = per_key.groupBy("file_name").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("scanned_rows").alias("scanned_rows"),
        F.sum("valid_rows").alias("valid_rows"),
        F.sum(F.when(has_key, F.bit_count("mask")).otherwise(F.lit(0))).alias("grouped_rows"),
        F.count_if(has_key).alias("keys"),
        F.sum(F.when(has_key, F.col("weight"))).alias("total_weight"),
    )
    out = usable.select("file_name").join(per_file, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_name",
        F.coalesce(F.col("raw_rows"), zero).cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("scanned_rows"), zero).cast("bigint").alias("scanned_rows"),
        F.coalesce(F.col("valid_rows"), zero).cast("bigint").alias("valid_rows"),
        F.coalesce(F.col("grouped_rows"), zero).cast("bigint").alias("grouped_rows"),
        F.coalesce(F.col("keys"), zero).cast("bigint").alias("keys"),
        F.coalesce(F.col("total_weight"), F.lit(0.0)).alias("total_weight"),
    )


def approx_keys_per_file(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct name keys per usable file, from mergeable HLL sketches.

    Repeated deliveries cannot change a distinct count, so no deduplicating
    shuffle is needed: each task builds one sketch per file and only the
    sketches move. Below a few thousand keys the sketch stores its coupons
    and the estimate is exact to within one; above, its relative error is
    about 0.4% at the default size.
    """
    valid = lines.filter(F.col("valid"))
    sketches = valid.groupBy("file_name").agg(F.hll_sketch_agg("name_key", lg_config_k).alias("sketch"))
    return sketches.select("file_name", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_keys"))
