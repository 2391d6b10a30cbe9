"""Labelled text files as they are stored, turned into the tables that the dictionary jobs read.

A stored file is one row: its name, its arrival time and all of its bytes. Each is
decoded, split into records and fields, and becomes the rows of the line table;
its first bytes go into the file listing. Files are parsed side by side, and a
file's lines leave the task in batches.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.session import ship_package, spread
from onomast.settings import DEFAULT, Settings
from onomast.sources.files import is_readable, sniff_delimiter

# First bytes of a file that the listing keeps for later inspection.
HEAD_BYTES = 4096
LINES_PER_BATCH = 10_000


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """The files of a plain folder as ``file_name``, ``received_at`` and ``content``."""
    found = spark.read.format("binaryFile").load(path).select(
        F.substring_index("path", "/", -1).alias("file_name"), F.col("modificationTime").alias("received_at"), "content"
    )
    # Spark's reader leaves empty files out; the listing names them too.
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    empty = [
        (file.getPath().getName(), datetime.fromtimestamp(file.getModificationTime() / 1000, timezone.utc), bytearray())
        for file in files
        if file.isFile() and file.getLen() == 0 and file.getPath().getName()[0] not in "._"
    ]
    return found.unionByName(spark.createDataFrame(empty, "file_name string, received_at timestamp, content binary"))


def listing(stored: DataFrame) -> DataFrame:
    """The file listing: every file, readable or not, with its size and first bytes."""
    return stored.select(
        "file_name",
        "received_at",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.substring("content", 1, HEAD_BYTES).alias("head"),
    )


def decode(content: bytes, encodings: tuple[str, ...]) -> str:
    """The text of a whole file by the first encoding that fits all of it, without a byte-order mark."""
    content = content.removeprefix(codecs.BOM_UTF8)
    for encoding in encodings:
        try:
            return content.decode(encoding)
        except UnicodeDecodeError:
            continue
    raise ValueError(f"None of {', '.join(encodings)} decodes the file.")


def records(text: str, separator: str) -> Iterator[list[str]]:
    """The fields of every record; a blank record has none.

    Quoted fields keep separators and line breaks, and an open quote runs to the end.
    """
    csv.field_size_limit(sys.maxsize)
    return csv.reader(io.StringIO(text, newline=""), delimiter=separator)


def line_table(stored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per record of every readable file: ``file_name``, ``line_no`` (from 1), ``fields``, ``loaded_at``."""
    ship_package(stored.sparkSession)
    encodings = settings.encodings

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, arrived, content in zip(*batch.columns, strict=True):
                text = decode(content.as_py(), encodings)
                lines, done = records(text, sniff_delimiter(text, settings)), 0
                while found := list(islice(lines, LINES_PER_BATCH)):
                    n = len(found)
                    columns = [pa.repeat(name, n), pa.array(range(done + 1, done + n + 1), pa.int64())]
                    columns += [pa.array(found, pa.list_(pa.string())), pa.repeat(arrived, n)]
                    yield pa.RecordBatch.from_arrays(columns, names=["file_name", "line_no", "fields", "loaded_at"])
                    done += n

    readable = stored.where(is_readable(F.col("file_name"), settings) & F.col("content").isNotNull())
    schema = "file_name string, line_no bigint, fields array<string>, loaded_at timestamp"
    return spread(readable.select("file_name", "received_at", "content")).mapInArrow(run, schema)
