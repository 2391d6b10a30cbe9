"""Expected values worked out by hand for small tables; all names and files are made up."""

import pytest

from onomast.functions.text import DASH_RUN
from onomast.operators import dictionary as D
from onomast.operators import evidence as V
from onomast.operators import scoring as S
from onomast.sources import files as FL
from onomast.sources import scan as SC

OBSERVED = "file_name string, name_key string, label string, weight double, source_bit int"


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def entries(spark):
    """ann is a strong entry up to a minimum confidence of 0.62; bo is weak."""
    rows = [
        ("ann", "female", 100.0, "UCI", 19.0, 62.0, 19.0, 0.62),
        ("bo", "male", 10.0, "Both", 5.5, 3.0, 1.5, 0.55),
        ("cy", "both", 40.0, "WGND", 0.0, 0.0, 40.0, 1.0),
    ]
    return spark.createDataFrame(rows, D.DICTIONARY_SCHEMA)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        ("male", "male", "male", "Dictionary"),
        ("male", "female", "male", "Dictionary"),
        ("female", "female", "both", "Mixed"),
        ("both", "male", "both", "ML Model"),
    ]
    return spark.createDataFrame(rows, "truth string, model_label string, hybrid_label string, route string")


def test_dialects(spark):
    samples = {
        "bom.csv": ("﻿name;sex\nann;f\n".encode(), "utf-8-sig", ";", True),
        "narrow.csv": ("name,sex\nJosé,m\n".encode("cp1252"), "cp1252", ",", False),
        "latin.txt": (b"a\x81|b\nc|d\n", "latin1", "|", False),
        "cut.csv": ("name\tsex\nJosé".encode()[:-1], "utf-8-sig", "\t", False),
        "quoted.csv": (b'"a,b";c\n"d,e,f";g\n', "utf-8-sig", ";", False),
        "empty.csv": (b"", "utf-8-sig", ",", False),
    }
    table = spark.createDataFrame([(n, v[0]) for n, v in samples.items()] + [("x.md", b"a,b")], "file_name string, head binary")
    assert _rows(FL.file_dialects(table)) == sorted((n, *v[1:]) for n, v in samples.items())


def test_scan_pads_short_lines_and_drops_long_ones(spark):
    listed = spark.createDataFrame([("a.csv", b"")], "file_name string, head binary")
    lines = [["name", "gender", "count"], ["ann", "f"], [], ["bo", "m", "2", "x"], ["cy", "u", "3"], ["cy", "u", "3"]]
    numbers = [1, 2, 3, 4, 5, 5]
    rows = spark.createDataFrame([("a.csv", n, f) for n, f in zip(numbers, lines)], "file_name string, line_no long, fields array<string>")
    assert _rows(SC.tolerant_scan(listed, rows).drop("file_name")) == [(2, 3, ["ann", "f", None]), (5, 3, ["cy", "u", "3"])]
    assert _rows(SC.rejected_rows(listed, rows).drop("file_name")) == [(4, "too wide", ["bo", "m", "2", "x"])]
    assert _rows(V.approx_keys_per_file(SC.classified_lines(listed, rows))) == [("a.csv", 2)]


def test_each_line_is_cleaned_once(spark):
    files = spark.createDataFrame([("a.csv", b"name,gender\n")], "file_name string, head binary")
    rows = [("a.csv", 1, ["name", "gender"]), ("a.csv", 2, ["Zo\u00eb", "F"]), ("a.csv", 3, ["--", "F"])]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, fields array<string>")
    found = SC.valid_observations(files, lines)
    assert [(r.name_key, r.label) for r in found.collect()] == [("zo\u00eb", "female")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(DASH_RUN) == 1


def test_provenance(spark):
    rows = [("a", "ann", "female", 1.0, 1), ("b", "ann", "male", 1.0, 2), ("b", "bo", "male", 1.0, 2)]
    assert _rows(V.source_provenance(spark.createDataFrame(rows, OBSERVED))) == [("ann", 3, "Both"), ("bo", 2, "WGND")]


def test_views_of_the_dictionary(spark, entries):
    shares = {r[0]: r[1:] for r in D.score_shares(entries).collect()}
    assert shares["ann"] == pytest.approx((0.19, 0.62, 0.19))
    assert _rows(D.hard_examples(entries).select("name_key", "hard")) == [("ann", True), ("bo", True), ("cy", True)]
    assert [tuple(r)[:2] for r in D.names_by_weight(entries).orderBy("rank").collect()] == [(1, "ann"), (2, "cy"), (3, "bo")]
    assert _rows(D.label_index(entries)) == [("both", 0), ("female", 1), ("male", 2)]
    weights = {r.label: (r.weight, r.share) for r in D.class_weights(entries).collect()}
    assert weights["both"] == pytest.approx((40.0, 40 / 150))
    evaluation = spark.createDataFrame([("male",), ("male",), ("both",)], "truth string")
    counts = {(r.stage, r.label): (r["count"], r.share) for r in D.class_counts(entries, evaluation).collect()}
    assert counts["evaluation", "male"] == (2, pytest.approx(2 / 3)) and counts["evaluation", "female"] == (0, 0.0)
    assert counts["dictionary", "female"] == (1, pytest.approx(1 / 3))


def test_lookup(spark, entries):
    keys = spark.createDataFrame([("ann",), ("bo",), ("di",)], "name_key string")
    assert _rows(S.dictionary_lookup(keys, entries)) == [("ann", "strong", "female", 0.62), ("bo", "weak", "male", 0.55), ("di", "miss", None, None)]


def test_dictionary_changes(spark, entries):
    moved = [("ann", "female", 200.0, "UCI", 0.0, 200.0, 0.0, 1.0), ("bo", "male", 10.0, "UCI", 9.0, 1.0, 0.0, 0.9), ("di", "male", 1.0, "UCI", 1.0, 0.0, 0.0, 1.0)]
    got = _rows(D.dictionary_changes(entries, spark.createDataFrame(moved, D.DICTIONARY_SCHEMA)))
    assert got == [
        ("bo", "changed", "male", "male", "Mixed", "Dictionary", 0.55, 0.9, 10.0, 10.0),
        ("cy", "removed", "both", None, "Dictionary", "ML Model", 1.0, None, 40.0, None),
        ("di", "added", None, "male", "ML Model", "Dictionary", None, 1.0, None, 1.0),
    ]
    assert D.dictionary_changes(entries, entries).isEmpty()


def test_file_influence_keeps_small_weights_beside_large_ones(spark):
    rows = [("a", "ann", "male", 1e17, 1), ("b", "ann", "female", 1e-3, 1), ("a", "bo", "male", 1.0, 1), ("b", "cy", "male", 1.0, 1), ("c", "cy", "male", 2.0, 1)]
    files = spark.createDataFrame([(f,) for f in "abcd"], "file_name string")
    got = _rows(D.file_influence(spark.createDataFrame(rows, OBSERVED), files))
    assert [r[:4] for r in got] == [("a", 2, 1, 1), ("b", 2, 0, 0), ("c", 1, 0, 0), ("d", 0, 0, 0)]
    assert sum(r[4] for r in got) == pytest.approx(1.0) and got[3][4] == 0.0


def test_split_spellings(spark):
    rows = [("jose", "male", 8.0, "UCI", 8.0, 0.0, 0.0, 1.0), ("josé", "female", 4.0, "UCI", 0.0, 4.0, 0.0, 1.0), ("josé", "male", 4.0, "UCI", 4.0, 0.0, 0.0, 1.0), ("sø", "male", 1.0, "UCI", 1.0, 0.0, 0.0, 1.0), ("so", "male", 1.0, "UCI", 1.0, 0.0, 0.0, 1.0)]
    (row,) = D.split_spellings(spark.createDataFrame(rows, D.DICTIONARY_SCHEMA)).collect()
    assert tuple(row) == ("jose", ["jose", "josé", "josé"], True, 16.0, "male", 0.75)
