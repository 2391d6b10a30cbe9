"""Incremental upkeep of the dictionary as file lines keep landing.

State lives in one folder on shared storage, in versioned, partitioned
Parquet tables plus a commit log:

    lines/version=k/      the distinct (file_name, line_no, fields) folded by version k
    first/version=k/      each file's first non-blank line as of version k
    evidence/version=k/   per (file, key) class scores and source bit as of version k
    dictionary/version=k/ the dictionary as of version k
    commits/version=k/    one row: version, high-water mark, line count; written last

A run reads the latest committed version, folds the lines that landed after
its mark (up to the run's own mark), and writes version k+1; the commit row is
written only after everything else, so a run stopped part-way leaves nothing
that a later run trusts, and rerunning simply rewrites the unfinished version.
A line already folded is never folded again, however often it is delivered or
a run is retried: new lines are anti-joined against the folded ones.

When a late line changes a file's first line (and so its header or column
roles), or the listing changes its profile, that file's evidence is recomputed
from all of its folded lines, so lines that landed before their file was listed
count from then on. Every other file, a new one too, only adds the evidence of
its new lines, so older lines are read again only for files that need it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.operators.dictionary import resolve_scores
from onomast.operators.evidence import score_sums
from onomast.session import broadcast_if_small, checkpoint_dir, path_exists
from onomast.settings import DEFAULT, Settings
from onomast.sources.files import file_profiles
from onomast.sources.scan import classified_lines

COMMIT_SCHEMA = "version int, mark timestamp, lines bigint"
LINE_COLUMNS = ["file_name", "line_no", "fields", "loaded_at"]


@dataclass
class Committed:
    version: int
    mark: object  # the latest loaded_at folded, or None before the first run


def _read_versioned(spark: SparkSession, path: str, version: int, schema: str) -> DataFrame:
    """All rows up to a version; none where nothing was ever written. Any other fault in reading is raised."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", version int")
    df = spark.read.schema(schema + ", version int").parquet(path)
    return df.filter(F.col("version") <= version)


def latest_commit(spark: SparkSession, state: str) -> Committed:
    if not path_exists(spark, f"{state}/commits"):
        return Committed(0, None)
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{state}/commits")
    row = commits.orderBy(F.col("version").desc()).select("version", "mark").first()
    return Committed(int(row.version), row.mark) if row else Committed(0, None)


def schema_text(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _at(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn("version", F.lit(version).cast("int"))


def _write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/version={version}")


LINES_SCHEMA = "file_name string, line_no bigint, fields array<string>, loaded_at timestamp"
FIRST_SCHEMA = "file_name string, first_line_no bigint, first_fields array<string>"
EVIDENCE_SCHEMA = (
    "file_name string, name_key string, male_score double, female_score double, both_score double, source_bits int"
)


def _evidence(lines: DataFrame, label_files: DataFrame, profiles: DataFrame, settings: Settings) -> DataFrame:
    """Per (file, key) class scores of distinct lines, given the files' profiles."""
    valid = classified_lines(label_files, lines, settings, profiles).filter(F.col("valid"))
    return valid.groupBy("file_name", "name_key").agg(
        *score_sums(F.col("label"), F.col("weight")), F.bit_or("source_bit").cast("int").alias("source_bits")
    )


def fold(
    spark: SparkSession,
    state: str,
    label_files: DataFrame,
    landed: DataFrame,
    mark,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Fold newly landed lines into the stored dictionary; returns the new dictionary version.

    ``landed`` may contain lines already folded and repeated deliveries;
    ``mark`` is recorded as the high-water mark of the new version.
    """
    checkpoint_dir(spark)
    done = latest_commit(spark, state)
    version = done.version + 1
    folded = _read_versioned(spark, f"{state}/lines", done.version, LINES_SCHEMA)
    fresh = landed.select(*LINE_COLUMNS).distinct()
    fresh = fresh.join(folded.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    # At least one file per core: the text work below reads them back, and a file is read by one task.
    parts = max(spark.sparkContext.defaultParallelism, landed.rdd.getNumPartitions())
    _write_version(fresh.repartition(parts), f"{state}/lines", version)
    fresh = spark.read.schema(LINES_SCHEMA).parquet(f"{state}/lines/version={version}")

    # First lines: the minimum over old and new lines, per file.
    old_first = _read_versioned(spark, f"{state}/first", done.version, FIRST_SCHEMA).filter(
        F.col("version") == done.version
    )
    # Their numbers alone fit a hash aggregation; with the fields beside them, Spark would sort all lines.
    per_file = fresh.groupBy("file_name").agg(
        F.min(F.when(F.size("fields") > 0, F.col("line_no"))).alias("line_no"), F.count(F.lit(1)).alias("lines")
    ).checkpoint(eager=True)
    new_first = fresh.join(F.broadcast(per_file), ["file_name", "line_no"], "left_semi").filter(F.size("fields") > 0)
    new_first = new_first.select(
        "file_name", F.col("line_no").alias("first_line_no"), F.col("fields").alias("first_fields")
    )
    first = (
        old_first.drop("version")
        .unionByName(new_first)
        .groupBy("file_name")
        .agg(F.min(F.struct("first_line_no", "first_fields")).alias("f"))
        .select("file_name", "f.first_line_no", "f.first_fields")
    )
    _write_version(_at(first, version), f"{state}/first", version)
    first = spark.read.parquet(f"{state}/first/version={version}")
    changed = first.join(old_first.drop("version"), ["file_name", "first_line_no", "first_fields"], "left_anti").select(
        "file_name"
    )

    # Profiles see each file's first line, represented as a one-line table.
    first_as_lines = first.select(
        "file_name", F.col("first_line_no").alias("line_no"), F.col("first_fields").alias("fields")
    )
    profiles = file_profiles(label_files, first_as_lines, settings).checkpoint(eager=True)
    profile_table = profiles.drop("name_column", "label_column", "weight_column", "header_line_no", "width")
    _write_version(_at(profile_table, version), f"{state}/profiles", version)
    # A file is redone when its first line or its profile changed. One that is listed only now has a new profile.
    known = _read_versioned(spark, f"{state}/profiles", done.version, schema_text(profile_table))
    known = known.filter(F.col("version") == done.version).drop("version")
    changed = changed.union(profile_table.subtract(known).select("file_name")).distinct()
    # A file without a first line so far has no older lines that count: its new lines are all that it needs.
    redone = changed.join(old_first, "file_name", "left_semi").checkpoint(eager=True)
    redone_files = redone.count()
    # Joined by a shuffle, all lines of a file would meet in one task, and so would the text work on them.
    redone = broadcast_if_small(redone, redone_files, settings.broadcast_row_limit)

    kept = _read_versioned(spark, f"{state}/evidence", done.version, EVIDENCE_SCHEMA).filter(
        F.col("version") == done.version
    ).drop("version")
    lines = fresh
    if redone_files:
        kept = kept.join(redone, "file_name", "left_anti")
        lines = lines.unionByName(folded.drop("version").join(redone, "file_name", "left_semi"))
    added = _evidence(lines, label_files, profiles, settings)
    evidence = (
        kept.unionByName(added)
        .groupBy("file_name", "name_key")
        .agg(
            F.sum("male_score").alias("male_score"),
            F.sum("female_score").alias("female_score"),
            F.sum("both_score").alias("both_score"),
            F.bit_or("source_bits").alias("source_bits"),
        )
    )
    _write_version(_at(evidence, version), f"{state}/evidence", version)
    evidence = spark.read.parquet(f"{state}/evidence/version={version}")
    scores = evidence.groupBy("name_key").agg(
        F.sum("male_score").alias("male_score"),
        F.sum("female_score").alias("female_score"),
        F.sum("both_score").alias("both_score"),
        F.bit_or("source_bits").alias("source_bits"),
    )
    dictionary = resolve_scores(scores, settings)
    _write_version(dictionary, f"{state}/dictionary", version)

    count = per_file.agg(F.sum("lines")).first()[0] or 0
    commit = spark.createDataFrame([(version, mark, count)], COMMIT_SCHEMA)
    commit.write.mode("overwrite").parquet(f"{state}/commits/version={version}")
    return spark.read.parquet(f"{state}/dictionary/version={version}")


def upsert_run(
    spark: SparkSession,
    state: str,
    label_files: DataFrame,
    file_rows: DataFrame,
    upto=None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """One scheduled run: fold the lines landed after the last mark and up to ``upto``.

    Without ``upto`` the run takes everything landed so far.
    """
    done = latest_commit(spark, state)
    if upto is None:
        upto = file_rows.agg(F.max("loaded_at")).first()[0]
    window = file_rows
    if done.mark is not None:
        window = window.filter(F.col("loaded_at") > F.lit(done.mark))
    if upto is not None:
        window = window.filter(F.col("loaded_at") <= F.lit(upto))
    return fold(spark, state, label_files, window, upto, settings)


def current_dictionary(spark: SparkSession, state: str) -> DataFrame:
    """The dictionary of the latest committed version."""
    done = latest_commit(spark, state)
    return spark.read.parquet(f"{state}/dictionary/version={done.version}")
