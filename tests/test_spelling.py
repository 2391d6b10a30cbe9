"""Suggestions for misspelled names against every single typing error. All names are made up."""

import random

from onomast.operators.scoring import HashModel, blend_weak_entries, predict_keys
from onomast.operators.spelling import misspelled_names
from onomast.settings import DEFAULT

DICTIONARY = "name_key string, label string, confidence double, weight double"


def one_error(a, b):
    """Whether one insertion, deletion, replacement or swap of neighbours turns ``a`` into ``b``."""
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    made = {x + y[1:] for x, y in cuts if y} | {x + c + y[1:] for x, y in cuts if y for c in set(b)}
    made |= {x + c + y for x, y in cuts for c in set(b)} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}
    return a != b and b in made


def test_every_single_error_and_no_other(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(250)} | {"x" * 3000, "😀a", "a😀"})
    entries = [(n, "male", 0.9, float(rng.choice((1, 2, 5)))) for n in names[::2]] + [("zoe", "female", 0.8, 5.0), ("zoé", "both", 0.7, 5.0 * (1 - 1e-12))]
    asked = [(n, i) for i, n in enumerate([*names, "zoi", "x" * 3001, "ab" * 9])]
    got = misspelled_names(spark.createDataFrame(asked, "name_key string, records long"), spark.createDataFrame(entries, DICTIONARY))
    known = {e[0] for e in entries}
    want = []
    for name, records in asked:
        near = [e for e in entries if name not in known and one_error(name, e[0])]
        if near:
            top = max(e[3] for e in near)
            best = min(e for e in near if e[3] >= top * (1 - 1e-9))
            want.append((name, *best, len(near), records))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 50


def test_weak_entries_are_scored_as_if_looked_up(spark):
    rows = [(f"n{i}", "both", i / 20, "a", 10.0, float(i % 7), float(i % 5), 1.0) for i in range(21)]
    columns = "name_key string, label string, confidence double, source string, weight double, male_score double, female_score double, both_score double"
    dictionary = spark.createDataFrame(rows, columns)
    found = ["name_key", "route", "p_male", "p_female", "p_both", "label", "confidence"]
    weak = [r for r in rows if r[2] < DEFAULT.min_confidence]
    looked_up = predict_keys(spark.createDataFrame([(r[0],) for r in weak], "name_key string"), dictionary, HashModel())
    got = blend_weak_entries(dictionary).select(*found).collect()
    assert sorted(got) == sorted(looked_up.select(*found).collect()) and len(got) == len(weak) > 0
