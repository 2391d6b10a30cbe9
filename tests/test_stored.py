"""Whole files to line table. File contents are made up for the tests."""

import csv
import io
import random

from pyspark.sql import functions as F

from onomast.operators import dictionary as D
from onomast.session import read_table
from onomast.sources import stored as SF


def _lines(spark, folder):
    stored = SF.read_folder(spark, str(folder))
    found = {}
    for row in SF.line_table(stored).orderBy("file_name", "line_no").collect():
        found.setdefault(row.file_name, []).append((row.line_no, row.fields))
    return stored, found


def test_encodings_separators_and_quotes(spark, tmp_path):
    files = {
        "bom.csv": "﻿name;sex\r\n\r\nZoë;f\r\n".encode(),
        "late.TXT": ("name,sex\n" + "ann,f\n" * 300 + "José,m").encode("cp1252"),
        "latin.csv": b"name|sex\n\x81\xe9|m\n",
        "quoted.csv": b'name,sex\n"Lee, ""Ann""\nMay" x,f\n"",m\nopen,"to the\nend',
        "empty.csv": b"",
        "cr.csv": b"name,sex\rann,f\r",
        "notes.md": b"name,sex\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    stored, found = _lines(spark, tmp_path)
    assert found["bom.csv"] == [(1, ["name", "sex"]), (2, []), (3, ["Zoë", "f"])]
    assert found["late.TXT"][-1] == (302, ["José", "m"])
    assert found["latin.csv"][-1] == (2, ["\x81é", "m"])
    assert found["quoted.csv"] == [(1, ["name", "sex"]), (2, ['Lee, "Ann"\nMay x', "f"]), (3, ["", "m"]), (4, ["open", "to the\nend"])]
    assert found["cr.csv"] == [(1, ["name", "sex"]), (2, ["ann", "f"])]
    assert set(found) == set(files) - {"empty.csv", "notes.md"}
    listed = {r.file_name: (r.size_bytes, bytes(r.head)) for r in SF.listing(stored).collect()}
    assert listed == {name: (len(content), content[:4096]) for name, content in files.items()}


def test_files_written_in_other_forms_give_the_same_dictionary(spark, small, tmp_path):
    label_files, file_rows = read_table(spark, small, "label_files"), read_table(spark, small, "file_rows")
    lines = {}
    for row in file_rows.select("file_name", "line_no", "fields").distinct().orderBy("file_name", "line_no").collect():
        lines.setdefault(row.file_name, []).append(row.fields)
    draw = random.Random(5)
    for name, fields in lines.items():
        text = io.StringIO(newline="")
        csv.writer(text, delimiter=draw.choice(",;\t|"), lineterminator=draw.choice(["\n", "\r\n"])).writerows(fields)
        content = text.getvalue().encode(draw.choice(["utf-8", "utf-8-sig"]))
        try:
            narrow = text.getvalue().encode("cp1252")
            # Text that also reads as UTF-8 can't be told apart in the narrow encoding.
            content = content if SF.decode(narrow, ("utf-8", "cp1252")) != text.getvalue() else narrow
        except UnicodeEncodeError:
            pass
        (tmp_path / name).write_bytes(content)
    stored = SF.read_folder(spark, str(tmp_path))
    want = D.build_dictionary(label_files, file_rows).drop("weight")
    got = D.build_dictionary(SF.listing(stored), SF.line_table(stored)).drop("weight")
    numbers = [F.round(c, 6).alias(c) for c in ("male_score", "female_score", "both_score", "confidence")]
    columns = ["name_key", "label", "source", *numbers]
    assert want.count() > 0
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(map(tuple, want.select(*columns).collect()))
