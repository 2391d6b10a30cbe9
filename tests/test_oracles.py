"""Jobs compared with SQL stating their expected result, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from onomast.operators import scoring
from onomast.plans import jobs
from onomast.sources import files

CASES = [
    ("tag_source", files.TAG_SOURCE_SQL, ["file_name"]),
    ("file_manifest", files.FILE_MANIFEST_SQL, ["file_name"]),
    ("expected_files", files.EXPECTED_FILES_SQL, ["file_name"]),
    ("split_name_lists", scoring.SPLIT_NAME_LISTS_SQL, ["list_id", "pos"]),
    ("table_preview", scoring.TABLE_PREVIEW_SQL, ["record_id"]),
]
TABLES = ["label_files", "file_rows", "expected_files", "contact_records", "pasted_lists", "gold_labels"]


@pytest.fixture(scope="module")
def con(medium):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(medium, t + '.parquet')}')")
    return c


def _norm(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.mark.parametrize("name,sql,key", CASES)
def test_job_matches_sql(spark, con, medium, name, sql, key):
    got = getattr(jobs, name)(spark, medium).toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for col in got.columns:
        a = [_norm(v) for v in got[col].tolist()]
        b = [_norm(v) for v in want[col].tolist()]
        assert [None if v != v else v for v in a] == [None if v != v else v for v in b], col
