"""Tolerant scan of the labelled files' lines.

Each line of a usable file is classified once: header, blank, too wide for
its file's columns, or data. Data lines are projected onto raw name, raw label
and raw weight by the file's bound columns, then cleaned into an observation
that is either valid evidence or rejected with a reason.

All of it is per-line column arithmetic after a broadcast join with the
per-file profile, so it runs as one map-only stage over the lines. Repeated
deliveries of a line are collapsed by :func:`distinct_lines`, a shuffle keyed
on (file_name, line_no) that spreads evenly however skewed the names are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.text import coerce_weight, normalize_ingest, standardize_label, strip_ws
from onomast.session import broadcast_if_small
from onomast.settings import DEFAULT, Settings
from onomast.sources.files import file_profiles, source_bit_of

KIND_HEADER = "header"
KIND_BLANK = "blank"
KIND_TOO_WIDE = "too_wide"
KIND_DATA = "data"

REASON_TOO_WIDE = "too wide"
REASON_BLANK_NAME = "blank name"
REASON_BAD_LABEL = "bad label"
REASON_BAD_WEIGHT = "bad weight"
REASON_EMPTY_KEY = "empty key"


def usable_profiles(profiles: DataFrame) -> DataFrame:
    """The columns of the usable files' profiles that the line scan needs."""
    def pos(name: str) -> Column:
        return F.array_position(F.col("columns"), F.col(name)).cast("int")

    return profiles.filter(F.col("usable")).select(
        "file_name",
        "header_line_no",
        F.col("width").cast("int").alias("width"),
        pos("name_column").alias("name_pos"),
        pos("label_column").alias("label_pos"),
        F.when(F.col("weight_column").isNotNull(), pos("weight_column")).alias("weight_pos"),
        source_bit_of(F.col("file_name")).cast("int").alias("source_bit"),
    )


def _field(pos: Column) -> Column:
    # A position past the end of a short line reads as null (padding).
    return F.when(pos.isNotNull(), F.try_element_at(F.col("fields"), pos))


def _with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are worked out once per row, however often later steps use them.

    Spark copies the expression of a plain column into every filter and column
    that refers to it; what a generator yields is never copied.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def bound_lines(
    label_files: DataFrame,
    file_rows: DataFrame,
    settings: Settings = DEFAULT,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Every delivered line of a usable file with its kind and its raw name, label and weight."""
    if profiles is None:
        profiles = file_profiles(label_files, file_rows, settings)
    files = usable_profiles(profiles)
    files = broadcast_if_small(files, label_files.count(), settings.broadcast_row_limit)
    lines = file_rows.join(files, "file_name")

    n = F.size("fields")
    kind = (
        F.when(F.col("header_line_no").isNotNull() & (F.col("line_no") == F.col("header_line_no")), F.lit(KIND_HEADER))
        .when(n == 0, F.lit(KIND_BLANK))
        .when(n > F.col("width"), F.lit(KIND_TOO_WIDE))
        .otherwise(F.lit(KIND_DATA))
    )
    lines = lines.withColumn("kind", kind)
    is_data = F.col("kind") == KIND_DATA
    return lines.withColumns(
        {
            "raw_name": F.when(is_data, _field(F.col("name_pos"))),
            "raw_label": F.when(is_data, _field(F.col("label_pos"))),
            "raw_weight": F.when(is_data, _field(F.col("weight_pos"))),
        }
    )


def classified_lines(
    label_files: DataFrame,
    file_rows: DataFrame,
    settings: Settings = DEFAULT,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Every delivered line of a usable file with its classification.

    Not deduplicated: repeated deliveries appear as often as delivered. All
    derived columns are deterministic in the line's content, so callers may
    filter before :func:`distinct_lines` and shuffle only what they keep.
    """
    lines = _with_computed(
        bound_lines(label_files, file_rows, settings, profiles),
        {
            "label": standardize_label(F.col("raw_label")),
            "weight": coerce_weight(F.col("raw_weight")),
            "name_blank": F.col("raw_name").isNull() | (strip_ws(F.col("raw_name")) == ""),
        },
    )
    # Cheap tests first, so the name key is only computed where it can matter.
    candidate = (F.col("kind") == KIND_DATA) & ~F.col("name_blank") & F.col("label").isNotNull() & (F.col("weight") > 0)
    lines = lines.withColumn("candidate", candidate)
    key = F.when(F.col("candidate"), normalize_ingest(F.col("raw_name"), settings.first_token_only))
    lines = _with_computed(lines, {"name_key": key})
    valid = F.col("candidate") & (F.col("name_key") != "")
    reason = (
        F.when(F.col("kind") == KIND_TOO_WIDE, F.lit(REASON_TOO_WIDE))
        .when(F.col("kind") != KIND_DATA, F.lit(None).cast("string"))
        .when(F.col("name_blank"), F.lit(REASON_BLANK_NAME))
        .when(F.col("label").isNull(), F.lit(REASON_BAD_LABEL))
        .when(~(F.col("weight") > 0), F.lit(REASON_BAD_WEIGHT))
        .when(F.col("name_key") == "", F.lit(REASON_EMPTY_KEY))
    )
    return lines.withColumns({"valid": F.coalesce(valid, F.lit(False)), "reason": reason})


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): repeated deliveries count once.

    Copies of a line are equal in every column, so a plain ``distinct`` over
    the selected columns is exact. It plans as a hash aggregation with a
    map-side step and no aggregate buffer, where keeping the first of each
    key would need a sort of all lines.
    """
    return lines.distinct()


def deal_by_line(lines: DataFrame) -> DataFrame:
    """Bring all deliveries of a line into one of many small partitions, where :func:`distinct_lines` needs no shuffle.

    Whole lines hardly ever repeat, so collapsing them before the shuffle as
    well would only fill the memory of the scan's tasks. The number of
    partitions is named because adaptive execution would merge them by their
    compressed size, and lines take several times that in memory.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(partitions, "file_name", "line_no")


def tolerant_scan(label_files: DataFrame, file_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Data lines of usable files, padded with nulls to the file's column count."""
    lines = bound_lines(label_files, file_rows, settings).filter(F.col("kind") == KIND_DATA)
    lines = distinct_lines(deal_by_line(lines.select("file_name", "line_no", "width", "fields")))
    pad = F.array_repeat(F.lit(None).cast("string"), F.col("width") - F.size("fields"))
    return lines.select("file_name", "line_no", "width", F.concat(F.col("fields"), pad).alias("values"))


def bind_columns(label_files: DataFrame, file_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw name, label and weight text of every scanned data line."""
    lines = bound_lines(label_files, file_rows, settings).filter(F.col("kind") == KIND_DATA)
    return distinct_lines(lines.select("file_name", "line_no", "raw_name", "raw_label", "raw_weight"))


def valid_observations(label_files: DataFrame, file_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lines that count as evidence: a name, a known label, a positive weight and a key."""
    lines = classified_lines(label_files, file_rows, settings).filter(F.col("valid"))
    lines = lines.select(
        "file_name",
        "line_no",
        "name_key",
        "label",
        "weight",
        "source_bit",
    )
    out = distinct_lines(lines)
    return out.select(
        "file_name",
        "line_no",
        "name_key",
        "label",
        "weight",
        F.when(F.col("source_bit") == 2, F.lit("WGND")).otherwise(F.lit("UCI")).alias("source"),
        "source_bit",
    )


def rejected_rows(label_files: DataFrame, file_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lines of usable files that are neither header, blank nor evidence, with the reason."""
    lines = classified_lines(label_files, file_rows, settings).filter(F.col("reason").isNotNull())
    lines = lines.select("file_name", "line_no", "reason", F.col("fields").alias("raw_fields"))
    return distinct_lines(lines)
