import os

import pytest
from pyspark.sql import functions as F

from brute import close, dictionary, resolve
from onomast.operators import dictionary as D
from onomast.operators import evidence as V
from onomast.session import read_table
from onomast.sources import scan as SC


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return read_table(spark, folder, "label_files"), read_table(spark, folder, "file_rows")


def test_dictionary_matches_brute_force(spark, tables):
    label_files, file_rows = tables
    files = [r.file_name for r in label_files.select("file_name").collect()]
    rows = [(r.file_name, r.line_no, r.fields) for r in file_rows.select("file_name", "line_no", "fields").collect()]
    expected = dictionary(files, rows)
    got = {r.name_key: r for r in D.build_dictionary(label_files, file_rows).collect()}
    assert set(got) == set(expected)
    names = {1: "UCI", 2: "WGND", 3: "Both"}
    for key, (m, f, b, bits) in expected.items():
        row = got[key]
        assert close(row.male_score, m) and close(row.female_score, f) and close(row.both_score, b), key
        label, conf = resolve(m, f, b)
        assert row.label == label, key
        assert close(row.confidence, conf), key
        assert row.source == names[bits], key
        assert close(row.weight, m + f + b), key


def test_weight_is_conserved_and_keys_unique(spark, tables):
    label_files, file_rows = tables
    obs = SC.valid_observations(label_files, file_rows)
    dic = D.build_dictionary(label_files, file_rows)
    total_obs = obs.agg(F.sum("weight")).first()[0] or 0.0
    total_dic = dic.agg(F.sum("weight")).first()[0] or 0.0
    assert total_dic == pytest.approx(total_obs, rel=1e-9)
    assert dic.count() == dic.select("name_key").distinct().count()


def test_row_audit_accounts_for_every_line(spark, tables):
    label_files, file_rows = tables
    from onomast.sources.files import file_profiles

    profiles = file_profiles(label_files, file_rows)
    lines = SC.classified_lines(label_files, file_rows, profiles=profiles)
    audit = V.row_accounting(lines, profiles.filter(F.col("usable")))
    rejected = SC.rejected_rows(label_files, file_rows).count()
    valid = SC.valid_observations(label_files, file_rows).count()
    totals = audit.agg(F.sum("raw_rows"), F.sum("valid_rows"), F.sum("grouped_rows")).first()
    assert totals[0] == rejected + valid
    assert totals[1] == valid
    assert totals[2] == V.union_sources(SC.valid_observations(label_files, file_rows)).count()


def test_pivot_merge_and_resolution_agree(spark, tables):
    label_files, file_rows = tables
    obs = SC.valid_observations(label_files, file_rows)
    pivot = {r.name_key: r for r in V.pivot_scores(V.weighted_evidence(obs)).collect()}
    merged = {r.name_key: r for r in V.merge_scores(obs).collect()}
    resolved = {r.name_key: r for r in D.resolve_pivot(V.pivot_scores(V.weighted_evidence(obs))).collect()}
    dic = {r.name_key: r for r in D.build_dictionary(label_files, file_rows).collect()}
    assert set(pivot) == set(merged) == set(dic) == set(resolved)
    for key, row in dic.items():
        assert close(pivot[key].male_score, row.male_score)
        assert close(merged[key].uci_both + merged[key].wgnd_both, row.both_score)
        assert resolved[key].label == row.label


def test_first_line_after_many_blank_lines(spark):
    from onomast.sources.files import first_lines

    # Made-up file lines: one file opens with 70 blank lines before its header.
    rows = [("f.csv", i, []) for i in range(1, 71)] + [("f.csv", 71, ["name", "gender"]), ("g.csv", 1, ["a", "b"])]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, fields array<string>")
    got = sorted((r.file_name, r.first_line_no, r.first_fields) for r in first_lines(df).collect())
    assert got == [("f.csv", 71, ["name", "gender"]), ("g.csv", 1, ["a", "b"])]
