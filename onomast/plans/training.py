"""The training job: dictionary, sample, split, fit, evaluate, sweep, save bundle and report.

Evaluation runs on the held-out split of the training rows, whose truth is
the dictionary's own label. Scored with the full dictionary this measures
mostly the dictionary (every test name has an entry), so the job also
reports the hybrid with the test keys removed from the dictionary, which
measures the model route on names it has never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.operators import dictionary as D
from onomast.operators import evaluation as E
from onomast.operators import model as M
from onomast.operators import sampling as SP
from onomast.plans.bundle import save_bundle
from onomast.session import new_run_dir, write_table
from onomast.settings import DEFAULT, Settings
from onomast.sources import files as FL
from onomast.sources import scan as SC
from onomast.operators import evidence as V


def _split_evaluation(test: DataFrame) -> DataFrame:
    return test.select("name_key", F.col("label").alias("truth"))


def train_and_evaluate(
    spark: SparkSession, label_files: DataFrame, file_rows: DataFrame, settings: Settings = DEFAULT
) -> dict[str, DataFrame]:
    """Run the whole training job and write its bundle and report tables.

    Returns the written report tables by name; ``run`` holds the folder.
    """
    run = new_run_dir(spark, "train_and_evaluate")
    profiles = write_table(FL.file_profiles(label_files, file_rows, settings), f"{run}/report/file_profiles")
    lines = SC.classified_lines(label_files, file_rows, settings, profiles)
    dictionary = write_table(D.dictionary_from_lines(lines, settings), f"{run}/dictionary_table")
    if dictionary.limit(1).count() == 0:
        raise RuntimeError("No usable training data found: no listed file gave valid evidence.")

    rows, audit = SP.training_set(dictionary, settings)
    rows = write_table(rows, f"{run}/training_rows")
    split = write_table(SP.stratified_split(rows, settings), f"{run}/split")
    train = rows.join(split.filter(F.col("split") == "train").select("name_key"), "name_key")
    test = rows.join(split.filter(F.col("split") == "test").select("name_key"), "name_key")

    model = M.fit_classifier(train.select("name_key", "label", "weight"), settings)
    save_bundle(spark, f"{run}/bundle", dictionary, model, settings)

    evaluation = _split_evaluation(test)
    scored = E.score_evaluation(evaluation, dictionary, model, settings).persist()
    unseen = dictionary.join(evaluation.select("name_key"), "name_key", "left_anti")
    honest = E.score_evaluation(evaluation, unseen, model, settings)

    reports = {
        "metrics": E.classification_metrics(E.confusion_matrix(scored)),
        "confusion": E.confusion_matrix(scored),
        "unseen_hybrid_metrics": E.metrics_from_confusion(
            E.single_predictor_confusion(honest, "hybrid_label"), "predictor"
        ),
        "route_rates": E.route_rates(scored),
        "ambiguous_class": E.ambiguous_class_errors(scored),
        "threshold_sweep": E.threshold_sweep(evaluation, dictionary, model, settings),
        "class_counts": D.class_distribution(
            {"dictionary": dictionary, "training": rows, "train": train, "test": test}
        ),
        "class_weights": D.class_distribution({"dictionary": dictionary, "training": rows}, weight="weight"),
        "row_accounting": V.row_accounting(lines, profiles.filter(F.col("usable"))),
    }
    written = {name: write_table(df, f"{run}/report/{name}") for name, df in reports.items()}
    written["best_thresholds"] = write_table(E.best_thresholds(written["threshold_sweep"]), f"{run}/report/best_thresholds")
    written["file_profiles"] = profiles
    counts = {
        "dictionary_rows": dictionary.count(),
        "training_rows": rows.count(),
        "train_rows": train.count(),
        "test_rows": test.count(),
        "feature_count": int(model.classifier.numFeatures),
    }
    written["summary"] = write_run_summary(spark, f"{run}/report/summary", settings, audit, counts, model.labels)
    written["run"] = run
    scored.unpersist()
    return written


def write_run_summary(
    spark: SparkSession, path: str, settings: Settings, audit: dict, counts: dict, labels: list[str]
) -> DataFrame:
    """One-row nested summary of the run: time, thresholds, classes, sampling audit, sizes."""
    mix = audit.get("target_class_mix") or {}
    row = {
        "thresholds": {
            "unisex_margin": settings.unisex_margin,
            "both_threshold": settings.both_threshold,
            "min_confidence": settings.min_confidence,
        },
        "labels": labels,
        "sampling": {
            "sampled_for_model": bool(audit.get("sampled_for_model")),
            "max_model_train_rows": int(audit.get("max_model_train_rows", 0)),
            "hard_rows_available": int(audit.get("hard_rows_available", 0)),
            "strong_rows_available": int(audit.get("strong_rows_available", 0)),
            "hard_rows_used": int(audit.get("hard_rows_used", 0)),
            "strong_rows_used": int(audit.get("strong_rows_used", 0)),
            "pool_rows": int(audit.get("pool_rows", 0)),
            "final_rows": int(audit.get("final_rows", 0)),
            "target_male": float(mix.get("male", 0.0)),
            "target_female": float(mix.get("female", 0.0)),
            "target_both": float(mix.get("both", 0.0)),
        },
        "sizes": {k: int(v) for k, v in counts.items()},
    }
    schema = (
        "thresholds struct<unisex_margin double, both_threshold double, min_confidence double>, "
        "labels array<string>, sampling struct<sampled_for_model boolean, max_model_train_rows bigint, "
        "hard_rows_available bigint, strong_rows_available bigint, hard_rows_used bigint, strong_rows_used bigint, "
        "pool_rows bigint, final_rows bigint, target_male double, target_female double, target_both double>, "
        "sizes struct<dictionary_rows bigint, training_rows bigint, train_rows bigint, test_rows bigint, feature_count bigint>"
    )
    df = spark.createDataFrame([row], schema).withColumn("generated_at", F.current_timestamp())
    df.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(df.schema).json(path)
