import datetime
import os

import pytest
from pyspark.sql import functions as F

from onomast.operators import dictionary as D
from onomast.session import new_run_dir, read_table
from onomast.streaming import incremental as INC


def _same(a, b):
    left = {r.name_key: r for r in a.collect()}
    right = {r.name_key: r for r in b.collect()}
    assert set(left) == set(right)
    for k, r in left.items():
        o = right[k]
        assert (r.label, r.source) == (o.label, o.source), k
        assert abs(r.weight - o.weight) <= 1e-9 * max(1.0, abs(r.weight)), k
        assert abs(r.confidence - o.confidence) <= 1e-9, k


def test_upsert_with_retries_equals_batch_build(spark, small):
    label_files, file_rows = read_table(spark, small, "label_files"), read_table(spark, small, "file_rows")
    state = new_run_dir(spark, "test_upsert")
    times = sorted(r[0] for r in file_rows.select("loaded_at").distinct().collect())
    marks = [times[len(times) // 3], times[len(times) // 3], times[2 * len(times) // 3], times[-1]]
    for mark in marks:
        INC.upsert_run(spark, state, label_files, file_rows, mark)
    INC.fold(spark, state, label_files, file_rows, times[-1])
    _same(INC.current_dictionary(spark, state), D.build_dictionary(label_files, file_rows))


FILES_SCHEMA = "file_name string, received_at timestamp, size_bytes long, head binary"
ROWS_SCHEMA = "file_name string, line_no long, fields array<string>, loaded_at timestamp"


@pytest.fixture
def two_files(spark):
    """Two small invented files, one line of each landing later than the rest."""
    day = [datetime.datetime(2026, 1, d) for d in (1, 2)]
    files = [(f, day[0], 40, b"name,gender\nann,f\n") for f in ("a.csv", "b.csv")]
    rows = [("a.csv", 1, ["name", "gender"], day[0]), ("a.csv", 2, ["ann", "f"], day[0]), ("a.csv", 3, ["bob", "m"], day[1])]
    rows += [("b.csv", 1, ["name", "gender"], day[0]), ("b.csv", 2, ["cid", "m"], day[0]), ("b.csv", 3, ["ann", "m"], day[1])]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(rows, ROWS_SCHEMA), day


def test_lines_of_a_file_listed_late_count(spark, two_files):
    files, rows, day = two_files
    state = new_run_dir(spark, "test_listed_late")
    INC.upsert_run(spark, state, files.where("file_name = 'a.csv'"), rows, day[0])
    INC.upsert_run(spark, state, files, rows, day[1])
    _same(INC.current_dictionary(spark, state), D.build_dictionary(files, rows))


def test_older_lines_are_read_again_only_for_files_that_changed(spark, two_files, monkeypatch):
    files, rows, day = two_files
    # Made-up lines: one of a.csv's lines and all of b.csv's, but for a blank one, land on the second day.
    blank = spark.createDataFrame([("b.csv", 0, [], day[0])], ROWS_SCHEMA)
    second = (F.col("file_name") == "b.csv") | (F.col("line_no") == 3)
    rows = rows.withColumn("loaded_at", F.when(second, F.lit(day[1])).otherwise(F.lit(day[0]))).union(blank)
    read = []
    evidence = INC._evidence

    def spy(lines, *rest):
        read.extend(lines.inputFiles())
        return evidence(lines, *rest)

    state = new_run_dir(spark, "test_new_file")
    INC.upsert_run(spark, state, files, rows, day[0])
    monkeypatch.setattr(INC, "_evidence", spy)
    INC.upsert_run(spark, state, files, rows, day[1])
    assert read and not [path for path in read if "version=1/" in path]
    _same(INC.current_dictionary(spark, state), D.build_dictionary(files, rows))


def test_first_lines_are_found_without_sorting_all_lines(spark, two_files, monkeypatch):
    files, rows, day = two_files
    plans = []
    write = INC._write_version

    def spy(df, path, version):
        if path.endswith("/first"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, path, version)

    monkeypatch.setattr(INC, "_write_version", spy)
    state = new_run_dir(spark, "test_first_lines")
    # Made-up lines: a blank one ahead of the header, and the header delivered twice.
    blank = spark.createDataFrame([("a.csv", 0, [], day[0])], ROWS_SCHEMA)
    rows = rows.union(blank).union(rows.where("line_no = 1"))
    INC.upsert_run(spark, state, files, rows)
    assert len(plans) == 1 and "min(struct(line_no" not in plans[0]
    _same(INC.current_dictionary(spark, state), D.build_dictionary(files, rows))


def test_a_header_that_lands_late_changes_what_older_lines_say(spark, two_files):
    files, _, day = two_files
    # Made-up lines: without the header, the first line passes for data with the columns name and gender.
    rows = [("a.csv", 2, ["m", "f"], day[0]), ("a.csv", 3, ["f", "m"], day[0]), ("a.csv", 3, ["f", "m"], day[0])]
    rows = spark.createDataFrame([*rows, ("a.csv", 1, ["gender", "name"], day[1])], ROWS_SCHEMA)
    state = new_run_dir(spark, "test_late_header")
    for mark in day:
        INC.upsert_run(spark, state, files, rows, mark)
    _same(INC.current_dictionary(spark, state), D.build_dictionary(files, rows))


def test_a_run_stopped_before_its_commit_is_repeated(spark, two_files, monkeypatch):
    files, rows, day = two_files
    state = new_run_dir(spark, "test_stopped")
    INC.upsert_run(spark, state, files, rows, day[0])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(INC, "resolve_scores", stop)
        with pytest.raises(KeyboardInterrupt):
            INC.upsert_run(spark, state, files, rows, day[1])
    assert INC.latest_commit(spark, state).version == 1
    INC.upsert_run(spark, state, files, rows, day[1])
    _same(INC.current_dictionary(spark, state), D.build_dictionary(files, rows))


def test_an_unreadable_commit_log_is_an_error(spark, two_files, tmp_path):
    files, rows, day = two_files
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="part-0.parquet"):
        INC.upsert_run(spark, str(tmp_path), files, rows, day[0])


def test_the_lines_of_one_file_are_read_by_several_tasks(spark, two_files, monkeypatch):
    files, _, day = two_files
    rows = [("a.csv", 1, ["name", "gender"], day[0])] + [("a.csv", i, [f"ann{i}", "f"], day[0]) for i in range(2, 400)]
    tasks = []
    evidence = INC._evidence

    def spy(lines, *rest):
        tasks.append(lines.select(F.spark_partition_id().alias("task")).distinct().count())
        return evidence(lines, *rest)

    monkeypatch.setattr(INC, "_evidence", spy)
    INC.upsert_run(spark, new_run_dir(spark, "test_tasks"), files, spark.createDataFrame(rows, ROWS_SCHEMA), day[0])
    assert max(tasks) > 1
