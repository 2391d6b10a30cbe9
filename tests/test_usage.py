"""Usage by country and year, and calibrated confidence. All names, files and reviews are made up for the tests."""

import itertools
import math
import random

import pytest

from brute import resolve
from onomast.operators.calibration import calibrated_confidence, rising_means
from onomast.operators.usage import country_differences, evidence_with, label_shifts
from onomast.sources.files import file_profiles

EVIDENCE = "name_key string, label string, weight double, value string"
LABELS = ("male", "female", "both")


def sums(rows):
    return [sum(w for _, label, w, _ in rows if label == which) for which in LABELS]


@pytest.fixture(scope="module")
def observed():
    rng = random.Random(8)
    years = ["1990", "1991", "1995", "2001", "", None, "19x0", "190", "19900"]
    rows = [(rng.choice("abcdef"), rng.choice(LABELS), float(rng.randint(1, 9)), rng.choice(years)) for _ in range(90)]
    return rows + [("turned", "male", 5.0, "1990"), ("turned", "male", 1.0, "1991"), ("turned", "female", 7.0, "2001"), ("once", "male", 1.0, "1990")]


def test_label_shifts_against_every_split(spark, observed):
    def fit(scores):
        return sum(w * math.log(w / sum(scores)) for w in scores if w)

    want = {}
    for name in {r[0] for r in observed}:
        rows = [r for r in observed if r[0] == name and r[3] and len(r[3]) == 4 and r[3].isdigit()]
        splits = []
        for year in sorted({r[3] for r in rows})[1:]:
            before, after = sums([r for r in rows if r[3] < year]), sums([r for r in rows if r[3] >= year])
            splits.append((fit(before) + fit(after) - fit(sums(rows)), int(year), before, after))
        if splits:
            top = max(s[0] for s in splits)
            gain, year, before, after = next(s for s in splits if s[0] > top - 1e-6)
            (old, old_sure), (new, new_sure) = resolve(*before), resolve(*after)
            if old != new:
                want[name] = (year, old, new, gain, old_sure, new_sure, sum(before), sum(after))
    got = {r.name_key: (r.change_year, r.before_label, r.after_label, *r[2:3], *r[5:]) for r in label_shifts(spark.createDataFrame(observed, EVIDENCE)).collect()}
    assert got.keys() == want.keys() and want["turned"][:3] == (2001, "male", "female")
    assert all(got[k][:3] == want[k][:3] and got[k][3:] == pytest.approx(want[k][3:]) for k in want)


def test_country_differences(spark):
    rows = [("ann", "female", 5.0, "us"), ("ann", "female", 1.0, "DE"), ("ann", "male", 4.0, "de"), ("ann", "male", 9.0, ""), ("ann", "male", 9.0, None), ("bo", "male", 1.0, "DE")]
    dictionary = spark.createDataFrame([("ann", "female", 0.9), ("bo", "male", 0.8)], "name_key string, label string, confidence double")
    got = country_differences(spark.createDataFrame(rows, EVIDENCE), dictionary).collect()
    assert [tuple(r) for r in got] == [("ann", "DE", "male", 0.8, 5.0, "female", 0.9)]


def test_evidence_with_a_column_of_its_own(spark):
    lines = [
        ("a.csv", 1, ["Name", "CODE", "gender", "code"]), ("a.csv", 2, ["Ann", " de ", "f", "x"]), ("a.csv", 2, ["Ann", " de ", "f", "x"]),
        ("a.csv", 3, ["Bo", "", "m"]), ("a.csv", 4, ["Cy", "us", "xx"]), ("b.csv", 1, ["name", "sex"]), ("b.csv", 2, ["Di", "f"]),
        ("c.csv", 1, ["name", "sex", "code"]), ("c.csv", 2, ["Ed", "m"]),
    ]
    rows = spark.createDataFrame(lines, "file_name string, line_no long, fields array<string>")
    files = spark.createDataFrame([(f, b"") for f in ("a.csv", "b.csv", "c.csv")], "file_name string, head binary")
    got = evidence_with("code", files, rows, file_profiles(files, rows)).select("name_key", "label", "weight", "value").collect()
    assert sorted(map(tuple, got), key=str) == [("ann", "female", 1.0, "de"), ("bo", "male", 1.0, ""), ("ed", "male", 1.0, None)]


def test_rising_means_against_all_poolings():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randint(1, 6)
        weights = [rng.randint(1, 5) for _ in range(n)]
        means = [rng.randint(0, w) / w for w in weights]
        best = None
        for cuts in itertools.product((False, True), repeat=n - 1):
            edges = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], n]
            values = []
            for a, b in itertools.pairwise(edges):
                values += [sum(m * w for m, w in zip(means[a:b], weights[a:b])) / sum(weights[a:b])] * (b - a)
            if all(x <= y + 1e-12 for x, y in itertools.pairwise(values)):
                loss = sum(w * (m - v) ** 2 for m, v, w in zip(means, values, weights))
                best = min(best or (loss, values), (loss, values))
        assert rising_means(means, weights) == pytest.approx(best[1])


def test_calibrated_confidence(spark):
    rows = [("Mixed", 0.5, "male", "male"), ("Mixed", 0.50001, "male", "both"), ("Mixed", 0.6, "male", "female"), ("Mixed", 0.9, "both", "both"), ("Dictionary", 0.6, "male", "male")]
    scored = spark.createDataFrame(rows, "route string, confidence double, hybrid_label string, truth string")
    got = sorted(map(tuple, calibrated_confidence(scored).collect()))
    third = pytest.approx(1 / 3)
    assert got == [("Dictionary", 0.6, 1, 1, 1.0), ("Mixed", 0.5, 2, 1, third), ("Mixed", 0.6, 1, 0, third), ("Mixed", 0.9, 1, 1, 1.0)]
    assert calibrated_confidence(scored.limit(0)).count() == 0
