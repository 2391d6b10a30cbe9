"""Profiling of the labelled-data folder.

The folder is described by two tables: a listing with one row per file and
its first bytes (``label_files``), and the files' lines already split into
fields (``file_rows``). Profiling decides, per file, whether the loader can
read it, its encoding and delimiter, whether its first line is a header, and
which columns hold the name, the label and the weight.

Profiles have one row per file, so they are small next to the lines; all the
per-line work joins them in with a size-checked broadcast.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.text import casefold, standardize_label, strip_ws
from onomast.session import checkpoint_dir
from onomast.settings import DEFAULT, SOURCE_BITS, SOURCE_UCI, SOURCE_WGND, WGND_PREFIX, Settings

UNSUPPORTED = "Unsupported extension"
MISSING_ROLES = "Missing name/gender columns"
USABLE = "OK"

PROFILE_SCHEMA = (
    "file_name string, encoding string, separator string, has_header boolean, columns array<string>, "
    "usable boolean, reason string, source string"
)


def is_readable(file_name: Column, settings: Settings = DEFAULT) -> Column:
    """True when the name ends in a readable extension, compared case-insensitively."""
    folded = casefold(file_name)
    test = F.lit(False)
    for ext in settings.readable_extensions:
        test = test | folded.endswith(F.lit(ext))
    return test


def source_of(file_name: Column) -> Column:
    """Evidence source of a file: WGND when its case-folded name starts with the WGND prefix."""
    return F.when(casefold(file_name).startswith(F.lit(WGND_PREFIX)), F.lit(SOURCE_WGND)).otherwise(F.lit(SOURCE_UCI))


def source_bit_of(file_name: Column) -> Column:
    return F.when(source_of(file_name) == SOURCE_WGND, F.lit(SOURCE_BITS[SOURCE_WGND])).otherwise(
        F.lit(SOURCE_BITS[SOURCE_UCI])
    )


def tag_source(label_files: DataFrame) -> DataFrame:
    """One row per listed file with its evidence source and provenance bit."""
    return label_files.select(
        "file_name",
        source_of(F.col("file_name")).alias("source"),
        source_bit_of(F.col("file_name")).cast("int").alias("source_bit"),
    )


def file_manifest(label_files: DataFrame, allowed: tuple[str, ...] = (), settings: Settings = DEFAULT) -> DataFrame:
    """Every listed file, flagged when its extension cannot be read.

    With an allow-list only files whose exact name is on it are kept.
    """
    files = label_files
    if allowed:
        files = files.filter(F.col("file_name").isin(list(allowed)))
    supported = is_readable(F.col("file_name"), settings)
    return files.select(
        "file_name",
        supported.alias("supported"),
        F.when(~supported, F.lit(UNSUPPORTED)).cast("string").alias("reason"),
        "size_bytes",
        "received_at",
    )


def expected_files_report(expected: DataFrame, label_files: DataFrame) -> DataFrame:
    """Which expected files are in the folder; names compare exactly."""
    present = label_files.select("file_name").distinct().withColumn("present", F.lit(True))
    return (
        expected.join(present, "file_name", "left")
        .select(
            "file_name",
            "required",
            F.coalesce(F.col("present"), F.lit(False)).alias("present"),
        )
        .withColumn("missing_required", F.col("required") & ~F.col("present"))
    )


# ---------------------------------------------------------------------------
# Dialect sniffing. :func:`sniff_delimiter` serves texts at hand in Python;
# tables of samples use the native :func:`dialect_columns`, with the same rule.


def _count_outside_quotes(line: str, delimiter: str) -> int:
    inside = False
    count = 0
    for ch in line:
        if ch == '"':
            inside = not inside
        elif ch == delimiter and not inside:
            count += 1
    return count


def sniff_delimiter(text: str, settings: Settings = DEFAULT) -> str:
    """The delimiter that occurs the same positive number of times on the most lines.

    Only the first non-blank lines are looked at; ties go to the earlier
    candidate and a comma is the answer when no candidate occurs.
    """
    lines = [line for line in text.splitlines() if line.strip()][: settings.sniff_lines]
    best, best_score = settings.delimiters[0], 0
    for delimiter in settings.delimiters:
        tally: dict[int, int] = {}
        for line in lines:
            n = _count_outside_quotes(line, delimiter)
            if n > 0:
                tally[n] = tally.get(n, 0) + 1
        score = max(tally.values(), default=0)
        if score > best_score:
            best, best_score = delimiter, score
    return best


# A multi-byte UTF-8 sequence cut by the end of a sample, in hex: a lead byte
# of a 2-, 3- or 4-byte character followed by fewer continuation bytes than it
# announces.
_UTF8_CUT_TAIL = (
    "(?:C[2-9A-F]|D[0-9A-F]|E[0-9A-F]|E[0-9A-F][89AB][0-9A-F]"
    "|F[0-4]|F[0-4][89AB][0-9A-F]|F[0-4][89AB][0-9A-F][89AB][0-9A-F])$"
)
# Bytes Windows-1252 leaves undefined, in hex, at a byte boundary.
_CP1252_UNDEFINED = "^(?:..)*?(?:81|8D|8F|90|9D)"
# Line breaks as Python's str.splitlines() sees them.
_LINE_BREAK = "\\r\\n|[\\n\\r\\x0B\\f\\x1C\\x1D\\x1E\\x85\\u2028\\u2029]"


def _cp1252_char(byte: int) -> str:
    try:
        return bytes([byte]).decode("cp1252")
    except UnicodeDecodeError:
        return chr(byte)


# Bytes 0x80..0x9F read as Latin-1 and as Windows-1252; the bytes the code
# page leaves undefined keep their Latin-1 control character.
LATIN1_HIGH = "".join(chr(c) for c in range(0x80, 0xA0))
CP1252_HIGH = "".join(_cp1252_char(c) for c in range(0x80, 0xA0))


def dialect_columns(head: Column, settings: Settings = DEFAULT) -> dict[str, Column]:
    """Encoding, delimiter and byte-order mark of a file from its first bytes.

    Native expressions only: the sample is UTF-8 when it is valid once a
    character cut by the sample end is set aside, Windows-1252 when it has
    none of that code page's undefined bytes, and Latin-1 otherwise. The
    delimiter is the candidate that occurs the same positive number of times,
    outside double quotes, on the most of the first non-blank lines; ties go
    to the earlier candidate and a comma wins when none occurs.
    """
    sample = F.coalesce(head, F.lit(b"").cast("binary"))
    hexed = F.hex(sample)
    tail = F.regexp_extract(hexed, _UTF8_CUT_TAIL, 0)
    kept = F.substring(sample, 1, F.length(sample) - F.length(tail) / 2)
    utf8 = F.is_valid_utf8(kept.cast("string"))
    cp1252 = ~hexed.rlike(_CP1252_UNDEFINED)
    encoding = (
        F.when(utf8, F.lit(settings.encodings[0]))
        .when(cp1252, F.lit("cp1252"))
        .otherwise(F.lit("latin1"))
    )
    latin = F.decode(sample, "ISO-8859-1")
    text = (
        F.when(utf8, F.decode(kept, "UTF-8"))
        .when(cp1252, F.translate(latin, LATIN1_HIGH, CP1252_HIGH))
        .otherwise(latin)
    )
    text = F.regexp_replace(text, "^\uFEFF", "")
    lines = F.filter(F.split(text, _LINE_BREAK), lambda line: strip_ws(line) != "")
    lines = F.slice(lines, 1, settings.sniff_lines)
    outside = F.transform(lines, lambda line: F.regexp_replace(line, '"[^"]*(?:"|$)', ""))

    def score(delimiter: str) -> Column:
        counts = F.transform(outside, lambda x: F.length(x) - F.length(F.replace(x, F.lit(delimiter), F.lit(""))))
        positive = F.filter(counts, lambda x: x > 0)
        freq = F.transform(positive, lambda x: F.size(F.filter(positive, lambda y: y == x)))
        return F.coalesce(F.array_max(freq), F.lit(0))

    scores = [score(d) for d in settings.delimiters]
    best = F.greatest(*scores)
    separator = F.lit(settings.delimiters[0])
    for d, sc in reversed(list(zip(settings.delimiters, scores))):
        separator = F.when(sc == best, F.lit(d)).otherwise(separator)
    separator = F.when(best == 0, F.lit(settings.delimiters[0])).otherwise(separator)
    has_bom = F.substring(sample, 1, 3) == F.lit(codecs.BOM_UTF8)
    return {"encoding": encoding, "separator": separator, "has_bom": has_bom}


def file_dialects(label_files: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Encoding, delimiter and byte-order mark of each readable file, from its first bytes."""
    readable = label_files.filter(is_readable(F.col("file_name"), settings))
    cols = dialect_columns(F.col("head"), settings)
    return readable.select("file_name", *[c.alias(n) for n, c in cols.items()])


# ---------------------------------------------------------------------------
# Header and column roles.


def _aliases(values: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _pick(columns: Column, candidates: tuple[str, ...]) -> Column:
    """First candidate (in priority order) present among the columns, else null."""
    present = F.filter(_aliases(candidates), lambda a: F.array_contains(columns, a))
    return F.try_element_at(present, F.lit(1))


# Line numbers looked at first when finding a file's first non-blank line.
FIRST_LINE_WINDOW = 64


def _first_of(lines: DataFrame) -> DataFrame:
    non_blank = lines.filter(F.size("fields") > 0)
    firsts = non_blank.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    picked = non_blank.join(F.broadcast(firsts), ["file_name", "line_no"], "left_semi")
    return picked.select(
        "file_name", F.col("line_no").alias("first_line_no"), F.col("fields").alias("first_fields")
    ).dropDuplicates(["file_name"])


def first_lines(file_rows: DataFrame) -> DataFrame:
    """Each file's first non-blank line and its line number.

    Only lines numbered up to a small window are read for this (the filter
    reaches the Parquet scan, so row groups past it are skipped); a file
    whose windowed lines are all blank is looked up again over all its
    lines. The small line-number table is broadcast back to pick the lines.
    """
    checkpoint_dir(file_rows.sparkSession)
    head = _first_of(file_rows.filter(F.col("line_no") <= FIRST_LINE_WINDOW)).checkpoint(eager=True)
    later = file_rows.filter(F.col("line_no") > FIRST_LINE_WINDOW).select("file_name").distinct()
    missing = later.join(head.select("file_name"), "file_name", "left_anti")
    if missing.limit(1).count() == 0:
        return head
    rest = _first_of(file_rows.join(F.broadcast(missing), "file_name", "left_semi"))
    return head.unionByName(rest)


def _unquote(token: Column) -> Column:
    return F.when(
        (F.length(token) >= 2) & token.startswith('"') & token.endswith('"'),
        token.substr(F.lit(2), F.length(token) - 2),
    ).otherwise(token)


def file_schemas(label_files: DataFrame, file_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Header decision, column names, role columns and usability per readable file."""
    readable = label_files.filter(is_readable(F.col("file_name"), settings)).select("file_name")
    files = readable.join(first_lines(file_rows), "file_name", "left")

    tokens = F.transform(F.col("first_fields"), lambda t: _unquote(strip_ws(t)))
    folded = F.transform(tokens, lambda t: casefold(t))
    known = _aliases(
        settings.name_aliases + settings.label_aliases + settings.weight_aliases + settings.other_header_words
    )
    any_known = F.exists(folded, lambda t: F.array_contains(known, t))
    second_is_label = (F.size(folded) >= 2) & standardize_label(F.try_element_at(folded, F.lit(2))).isNotNull()
    has_lines = F.col("first_fields").isNotNull()
    has_header = F.when(~has_lines, F.lit(True)).when(any_known, F.lit(True)).when(second_is_label, F.lit(False)).otherwise(
        F.lit(True)
    )
    width = F.size(tokens)
    by_width = (
        F.when(width == 2, _aliases(("name", "gender")))
        .when(width == 3, _aliases(("name", "gender", "weight")))
        .when(width == 4, _aliases(("name", "gender", "count", "probability")))
        .otherwise(F.transform(F.sequence(F.lit(1), F.greatest(width, F.lit(1))), lambda i: F.concat(F.lit("column_"), i.cast("string"))))
    )
    by_width = F.when(width >= 1, by_width).otherwise(F.array().cast("array<string>"))
    columns = F.when(~has_lines, F.array().cast("array<string>")).when(has_header, folded).otherwise(by_width)

    out = files.select(
        "file_name",
        "first_line_no",
        has_header.alias("has_header"),
        columns.alias("columns"),
    )
    out = out.select(
        "*",
        _pick(F.col("columns"), settings.name_aliases).alias("name_column"),
        _pick(F.col("columns"), settings.label_aliases).alias("label_column"),
        _pick(F.col("columns"), settings.weight_aliases).alias("weight_column"),
    )
    usable = F.col("name_column").isNotNull() & F.col("label_column").isNotNull()
    return out.select(
        "file_name",
        "has_header",
        "columns",
        "name_column",
        "label_column",
        "weight_column",
        usable.alias("usable"),
        F.when(usable, F.lit(USABLE)).otherwise(F.lit(MISSING_ROLES)).alias("reason"),
        "first_line_no",
    )


def file_profiles(label_files: DataFrame, file_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One profile per listed file, as a run records it.

    Carries the column positions of the three roles, the header line number
    and the column count, which the scan of the lines needs.
    """
    listing = label_files.select("file_name", "head")
    if settings.allowed_files:
        listing = listing.filter(F.col("file_name").isin(list(settings.allowed_files)))
    dialects = file_dialects(listing, settings).drop("has_bom")
    schemas = file_schemas(listing, file_rows, settings)
    readable = is_readable(F.col("file_name"), settings)
    joined = listing.select("file_name").join(dialects, "file_name", "left").join(schemas, "file_name", "left")
    return joined.select(
        "file_name",
        F.when(readable, F.col("encoding")).otherwise(F.lit("n/a")).alias("encoding"),
        F.when(readable, F.col("separator")).otherwise(F.lit("n/a")).alias("separator"),
        F.when(readable, F.col("has_header")).otherwise(F.lit(True)).alias("has_header"),
        F.when(readable, F.col("columns")).otherwise(F.array().cast("array<string>")).alias("columns"),
        F.when(readable, F.col("usable")).otherwise(F.lit(False)).alias("usable"),
        F.when(readable, F.col("reason")).otherwise(F.lit(UNSUPPORTED)).alias("reason"),
        source_of(F.col("file_name")).alias("source"),
        F.col("name_column"),
        F.col("label_column"),
        F.col("weight_column"),
        F.when(F.col("has_header"), F.col("first_line_no")).alias("header_line_no"),
        F.size(F.col("columns")).alias("width"),
    )


# SQL stating the expected result (DuckDB, tables registered as views under their names) for
# the queries above whose result plain SQL states directly.

TAG_SOURCE_SQL = """
SELECT file_name,
       CASE WHEN starts_with(lower(file_name), 'wgnd_') THEN 'WGND' ELSE 'UCI' END AS source,
       CAST(CASE WHEN starts_with(lower(file_name), 'wgnd_') THEN 2 ELSE 1 END AS INTEGER) AS source_bit
FROM label_files
"""

FILE_MANIFEST_SQL = """
SELECT file_name,
       (lower(file_name) LIKE '%.csv' OR lower(file_name) LIKE '%.txt') AS supported,
       CASE WHEN NOT (lower(file_name) LIKE '%.csv' OR lower(file_name) LIKE '%.txt')
            THEN 'Unsupported extension' END AS reason,
       size_bytes,
       received_at
FROM label_files
"""

EXPECTED_FILES_SQL = """
SELECT e.file_name,
       e.required,
       (l.file_name IS NOT NULL) AS present,
       (e.required AND l.file_name IS NULL) AS missing_required
FROM expected_files e
LEFT JOIN (SELECT DISTINCT file_name FROM label_files) l ON l.file_name = e.file_name
"""
