"""The whole training job on a made-up file whose results can be worked out by hand."""

from datetime import datetime

import pytest

from onomast.plans.training import train_and_evaluate
from onomast.settings import DEFAULT

WHEN = datetime(2026, 1, 1)
STEMS = ["bar", "cel", "dor", "fan", "gil", "hon", "jas", "kel", "lor", "mar", "nel", "pet", "ros", "sal", "tam", "ver", "wil", "yor", "zan", "bel"]


def test_metrics_and_report(spark):
    # Twenty names a class, told apart by their endings; each has clear evidence, of weight 100 or 50.
    rows = [["name", "gender", "count"], *([s + "ella", "F", "100"] for s in STEMS), *([s + "otto", "M", "50"] for s in STEMS), ["broken", "n/a", "1"]]
    text = "\n".join(",".join(r) for r in rows).encode()
    files = spark.createDataFrame([("names.csv", WHEN, len(text), bytearray(text))], "file_name string, received_at timestamp, size_bytes long, head binary")
    lines = [("names.csv", n, r, WHEN) for n, r in enumerate(rows, 1)]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, fields array<string>, loaded_at timestamp")
    reports = train_and_evaluate(spark, files, lines)

    # Four of each class are held out, and every one has a strong entry.
    confusion = {(r.predictor, r.truth, r.predicted): r["count"] for r in reports["confusion"].collect()}
    predictors = {p for p, _, _ in confusion}
    assert len(predictors) == 2 and len(confusion) == 18
    for (_, truth, predicted), n in confusion.items():
        assert n == (4 if truth == predicted != "both" else 0)
    for r in reports["metrics"].collect():
        # No name is truly both, so that class scores 0 and pulls the plain mean down to two thirds.
        want = {"both": 0, "macro avg": 2 / 3}.get(r.scope, 1)
        assert (r.precision, r.recall, r.f1) == pytest.approx((want,) * 3)
        assert r.support == {"both": 0, "female": 4, "male": 4}.get(r.scope, 8)

    counts = {(r.stage, r.label): r.value for r in reports["class_counts"].collect()}
    for stage, n in (("dictionary", 20), ("training", 20), ("train", 16), ("test", 4)):
        assert [counts[stage, label] for label in ("female", "male", "both")] == [n, n, 0]
    weights = {(r.stage, r.label): (r.value, r.share) for r in reports["class_weights"].collect()}
    assert weights["dictionary", "female"] == pytest.approx((2000, 2 / 3))
    assert weights["dictionary", "male"] == pytest.approx((1000, 1 / 3))

    summary = reports["summary"].first()
    sizes = summary.sizes.asDict()
    assert sizes.pop("feature_count") > 0
    assert sizes == {"dictionary_rows": 40, "training_rows": 40, "train_rows": 32, "test_rows": 8}
    assert summary.thresholds.min_confidence == DEFAULT.min_confidence and list(summary.labels) == ["female", "male"]
    assert not summary.sampling.sampled_for_model
    assert len(reports["threshold_sweep"].collect()) == 36
