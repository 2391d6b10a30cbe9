import datetime
import re

from onomast.sources import scan as SC

FILES_SCHEMA = "file_name string, received_at timestamp, size_bytes long, head binary"
ROWS_SCHEMA = "file_name string, line_no long, fields array<string>, loaded_at timestamp"


def test_lines_are_collapsed_only_where_all_their_deliveries_meet(spark):
    # Made-up lines: delivered twice, with a null field, short, blank and too wide.
    day = datetime.datetime(2026, 1, 1)
    lines = [["name", "gender"], ["ann", "f"], ["ann", "f"], ["bob", None], ["cid"], [], ["dan", "m", "x"]]
    rows = [("a.csv", i, fields, day) for i, fields in enumerate(lines, 1)]
    files = spark.createDataFrame([("a.csv", day, 40, b"name,gender\nann,f\n")], FILES_SCHEMA)
    found = SC.tolerant_scan(files, spark.createDataFrame(rows + rows[1:5], ROWS_SCHEMA))

    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [keys for keys in re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan) if "line_no" in keys]
    assert [re.findall(r"[a-z_]+(?=#)", keys) for keys in dealt] == [["file_name", "line_no"]]
    expected = [(2, ["ann", "f"]), (3, ["ann", "f"]), (4, ["bob", None]), (5, ["cid", None])]
    assert sorted((r.line_no, r.values) for r in found.select("line_no", "values").collect()) == expected
