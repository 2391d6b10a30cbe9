import pytest
from pyspark.sql import functions as F

from onomast.functions.decisions import argmax_label, decide_label, resolve_evidence
from onomast.operators.dictionary import DICTIONARY_SCHEMA
from onomast.operators.scoring import predict_keys

STORED = [
    ((10, 90, 0), "female", 0.9),
    ((60, 40, 0), "male", 0.6),
    ((50, 50, 0), "both", 1.0),
    ((23, 17, 0), "both", 0.85),
    ((10, 10, 80), "both", 0.8),
    ((0, 20, 80), "both", 0.8),
    ((58, 42, 0), "male", 0.58),
    ((75, 0, 25), "both", 0.25),
    ((0, 0, 0), "both", 0.0),
]


def test_stored_label_rule(spark):
    df = spark.createDataFrame([tuple(map(float, s)) for s, _, _ in STORED], "m double, f double, b double")
    got = df.select(resolve_evidence(F.col("m"), F.col("f"), F.col("b")).alias("d")).collect()
    for (_, label, conf), row in zip(STORED, got):
        assert row.d.label == label
        assert row.d.confidence == pytest.approx(conf)


class FixedModel:
    """Stand-in model that always answers the same probabilities."""

    kind = "fixed"

    def __init__(self, m, f, b):
        self.p = (m, f, b)

    def score(self, df, key="name_key", needed=None):
        m, f, b = self.p
        return df.withColumns({"model_male": F.lit(m), "model_female": F.lit(f), "model_both": F.lit(b)})


ROUTES = [
    ("a", (10, 90, 0), "Dictionary", "female", 0.9),
    ("b", (60, 40, 0), "Dictionary", "male", 0.6),
    ("c", (50, 50, 0), "Dictionary", "both", 0.5),
    ("d", (23, 17, 0), "Dictionary", "both", 0.575),
    ("e", (10, 10, 80), "Dictionary", "both", 1.0),
    ("f", (0, 20, 80), "Dictionary", "both", 0.8),
    ("g", (58, 42, 0), "Mixed", "male", 0.723),
    ("h", (75, 0, 25), "Mixed", "male", 0.7825),
    ("i", None, "ML Model", "male", 0.8),
    ("", None, "ML Model", "both", 0.0),
]


def _dictionary(spark):
    rows = []
    for key, scores, *_ in ROUTES:
        if scores is None:
            continue
        m, f, b = map(float, scores)
        rows.append((key, m, f, b))
    df = spark.createDataFrame(rows, "name_key string, male_score double, female_score double, both_score double")
    d = resolve_evidence(F.col("male_score"), F.col("female_score"), F.col("both_score"))
    return df.select(
        "name_key",
        d.label.alias("label"),
        (F.col("male_score") + F.col("female_score") + F.col("both_score")).alias("weight"),
        F.lit("UCI").alias("source"),
        "male_score",
        "female_score",
        "both_score",
        d.confidence.alias("confidence"),
    ).select(*[c.split(" ")[0] for c in DICTIONARY_SCHEMA.split(", ")])


def test_routes_with_fixed_model(spark):
    keys = spark.createDataFrame([(r[0],) for r in ROUTES], "name_key string")
    out = {r.name_key: r for r in predict_keys(keys, _dictionary(spark), FixedModel(0.8, 0.1, 0.1)).collect()}
    for key, _, route, label, conf in ROUTES:
        row = out[key]
        assert (row.route, row.label) == (route, label), key
        assert row.confidence == pytest.approx(conf, abs=1e-9), key
    empty = out[""]
    assert (empty.p_male, empty.p_female, empty.p_both) == (0.0, 0.0, 1.0)


def test_model_route_low_confidence(spark):
    keys = spark.createDataFrame([("zz",)], "name_key string")
    row = predict_keys(keys, _dictionary(spark), FixedModel(0.5, 0.3, 0.2)).first()
    assert (row.route, row.label, row.confidence) == ("ML Model", "both", 0.5)


def test_decide_and_argmax(spark):
    df = spark.createDataFrame([(0.5, 0.3, 0.2), (0.2, 0.2, 0.6), (0.4, 0.4, 0.2), (0.3, 0.3, 0.3)], "m double, f double, b double")
    rows = df.select(
        decide_label(F.col("m"), F.col("f"), F.col("b")).alias("d"), argmax_label(F.col("m"), F.col("f"), F.col("b")).alias("a")
    ).collect()
    assert [r.d.label for r in rows] == ["both", "both", "both", "both"]
    assert [r.a for r in rows] == ["male", "both", "female", "both"]
