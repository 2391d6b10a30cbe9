"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the Parquet tables
(``label_files``, ``file_rows``, ``expected_files``, ``contact_records``,
``pasted_lists``, ``gold_labels``) and returns a DataFrame. Jobs that a run
must keep (the dictionary, file profiles, quarantine, exports) write them
under the session's shared output folder and return what they wrote, read
back from storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.functions import text as T
from onomast.functions.decisions import decide_label as decide_rule
from onomast.functions.decisions import argmax_label, hash_probabilities
from onomast.operators import calibration as C
from onomast.operators import dictionary as D
from onomast.operators import evaluation as E
from onomast.operators import evidence as V
from onomast.operators import features as FT
from onomast.operators import model as M
from onomast.operators import sampling as SP
from onomast.operators import scoring as S
from onomast.operators import spelling as SL
from onomast.operators import usage as U
from onomast.plans import training as TR
from onomast.plans.bundle import Bundle, load_bundle, save_bundle
from onomast.session import new_run_dir, read_table, spread, write_table
from onomast.settings import DEFAULT, Settings
from onomast.sources import files as FL
from onomast.sources import scan as SC
from onomast.sources import stored as SF
from onomast.sources.csv import write_csv
from onomast.streaming import incremental as INC
from onomast.streaming import streams as ST


# Tables whose rows carry per-row text work (name keys, label parsing, reading a file's first bytes).
_ROW_HEAVY = ("label_files", "file_rows", "contact_records")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    try:
        df = read_table(spark, data_dir, name)
        return spread(df) if name in _ROW_HEAVY else df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"Input table '{name}' not found under {data_dir}") from exc
        raise


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read(spark, data_dir, "label_files"), _read(spark, data_dir, "file_rows")


# ---------------------------------------------------------------------------
# Stored files


def load_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse whole stored files; writes the line table and the file listing that the other jobs read."""
    stored = _read(spark, data_dir, "stored_files")
    run = new_run_dir(spark, "load_label_files")
    write_table(SF.listing(stored), f"{run}/label_files.parquet")
    return write_table(SF.line_table(stored), f"{run}/file_rows.parquet")


# ---------------------------------------------------------------------------
# Folder profiling


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence source of every listed file, from its name."""
    return FL.tag_source(_read(spark, data_dir, "label_files"))


def file_manifest(spark: SparkSession, data_dir: str, allowed: tuple[str, ...] = ()) -> DataFrame:
    """Every listed file and whether the loader can read its extension."""
    try:
        listing = _read(spark, data_dir, "label_files")
    except FileNotFoundError:
        return spark.createDataFrame(
            [], "file_name string, supported boolean, reason string, size_bytes bigint, received_at timestamp"
        )
    return FL.file_manifest(listing, allowed)


def expected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which expected input files are present and which are missing."""
    return FL.expected_files_report(_read(spark, data_dir, "expected_files"), _read(spark, data_dir, "label_files"))


def file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding and delimiter of each readable file, sniffed from its first bytes."""
    return FL.file_dialects(_read(spark, data_dir, "label_files"))


def file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, columns, role columns and usability of each readable file."""
    label_files, file_rows = _inputs(spark, data_dir)
    return FL.file_schemas(label_files, file_rows).drop("first_line_no")


def file_profiles(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The profile table of a run, written with it."""
    label_files, file_rows = _inputs(spark, data_dir)
    profiles = FL.file_profiles(label_files, file_rows, settings).select(
        "file_name", "encoding", "separator", "has_header", "columns", "usable", "reason", "source"
    )
    return write_table(profiles, new_run_dir(spark, "file_profiles"))


# ---------------------------------------------------------------------------
# Line scan


def tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of usable files, once each, padded to the file's width."""
    return SC.tolerant_scan(*_inputs(spark, data_dir))


def bind_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw name, label and weight text of every data line."""
    return SC.bind_columns(*_inputs(spark, data_dir))


def standardize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw label spelling found in the files and the class it maps to."""
    bound = SC.bind_columns(*_inputs(spark, data_dir))
    raw = bound.select("raw_label").filter(F.col("raw_label").isNotNull()).distinct()
    return raw.select("raw_label", T.standardize_label(F.col("raw_label")).alias("label"))


def coerce_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw weight text found in the files and the number it parses to."""
    bound = SC.bind_columns(*_inputs(spark, data_dir))
    raw = bound.select("raw_weight").distinct()
    return raw.select("raw_weight", T.coerce_weight(F.col("raw_weight")).alias("weight"))


def normalize_ingest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Dictionary key of every distinct raw name found in the files."""
    bound = SC.bind_columns(*_inputs(spark, data_dir))
    raw = bound.select("raw_name").filter(F.col("raw_name").isNotNull()).distinct()
    return raw.select("raw_name", T.normalize_ingest(F.col("raw_name"), settings.first_token_only).alias("name_key"))


def normalize_lookup(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Lookup key of every distinct name in the user table."""
    names = _read(spark, data_dir, "contact_records").select(F.col("full_name").alias("raw_name")).distinct()
    return names.select("raw_name", T.normalize_lookup(F.col("raw_name"), settings.first_token_only).alias("name_key"))


def valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines that count as evidence."""
    return SC.valid_observations(*_inputs(spark, data_dir)).drop("source_bit")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines of usable files with the reason, written as a table."""
    rejected = SC.rejected_rows(*_inputs(spark, data_dir))
    return write_table(rejected, new_run_dir(spark, "rejected_rows"))


# ---------------------------------------------------------------------------
# Evidence and dictionary


def weighted_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed weight per name key and label."""
    return V.weighted_evidence(SC.valid_observations(*_inputs(spark, data_dir)))


def pivot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name key, the three class scores and their total."""
    return V.pivot_scores(V.weighted_evidence(SC.valid_observations(*_inputs(spark, data_dir))))


def merge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source scores side by side and their sums."""
    return V.merge_scores(SC.valid_observations(*_inputs(spark, data_dir)))


def source_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources gave valid evidence for each name key."""
    return V.source_provenance(SC.valid_observations(*_inputs(spark, data_dir)))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file grouped evidence stacked into one long table."""
    return V.union_sources(SC.valid_observations(*_inputs(spark, data_dir)))


def row_accounting(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Row audit per usable file."""
    label_files, file_rows = _inputs(spark, data_dir)
    profiles = FL.file_profiles(label_files, file_rows, settings)
    lines = SC.classified_lines(label_files, file_rows, settings, profiles)
    return V.row_accounting(lines, profiles.filter(F.col("usable")))


def approx_keys_per_file(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Sketch-based estimate of distinct name keys per usable file."""
    return V.approx_keys_per_file(SC.classified_lines(*_inputs(spark, data_dir), settings))


def build_dictionary_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, job: str = "build_dictionary"
) -> tuple[DataFrame, DataFrame, str]:
    """Profile the folder, build the dictionary and write both tables.

    Returns the dictionary and the profiles read back from storage, and the
    run folder they were written to.
    """
    label_files, file_rows = _inputs(spark, data_dir)
    run = new_run_dir(spark, job)
    profiles = FL.file_profiles(label_files, file_rows, settings)
    profiles = write_table(profiles, f"{run}/file_profiles")
    lines = SC.classified_lines(label_files, file_rows, settings, profiles)
    dictionary = write_table(D.dictionary_from_lines(lines, settings), f"{run}/dictionary")
    return dictionary, profiles, run


def build_dictionary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The weighted name dictionary over every listed file."""
    return build_dictionary_tables(spark, data_dir, settings)[0]


def build_dictionary_expected_only(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The dictionary over the expected files only; absent expected files are reported."""
    expected = _read(spark, data_dir, "expected_files")
    label_files, file_rows = _inputs(spark, data_dir)
    run = new_run_dir(spark, "build_dictionary_expected_only")
    write_table(FL.expected_files_report(expected, label_files), f"{run}/expected_files")
    listed = label_files.join(expected.select("file_name"), "file_name", "left_semi")
    profiles = write_table(FL.file_profiles(listed, file_rows, settings), f"{run}/file_profiles")
    lines = SC.classified_lines(listed, file_rows, settings, profiles)
    return write_table(D.dictionary_from_lines(lines, settings), f"{run}/dictionary")


def _dictionary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return build_dictionary_tables(spark, data_dir, settings)[0]


def _dictionary_lazy(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return D.build_dictionary(*_inputs(spark, data_dir), settings)


def score_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dictionary entry's scores as shares summing to one."""
    return D.score_shares(_dictionary_lazy(spark, data_dir))


def resolve_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label and confidence of every name key from its evidence."""
    pivot = V.pivot_scores(V.weighted_evidence(SC.valid_observations(*_inputs(spark, data_dir))))
    return D.resolve_pivot(pivot)


def names_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entries ranked by evidence weight."""
    return D.names_by_weight(_dictionary_lazy(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares in the dictionary and in the evaluation set."""
    evaluation = E.evaluation_set(_read(spark, data_dir, "gold_labels"))
    return D.class_counts(_dictionary_lazy(spark, data_dir), evaluation)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence weight and share of each label in the dictionary."""
    return D.class_weights(_dictionary_lazy(spark, data_dir))


def hard_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entries the model must learn most."""
    return D.hard_examples(_dictionary_lazy(spark, data_dir))


def dictionary_diff(
    spark: SparkSession,
    data_dir: str,
    mark: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc),
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Names whose label or route changed through the lines that landed from ``mark`` on."""
    label_files, file_rows = _inputs(spark, data_dir)
    old = D.build_dictionary(label_files, file_rows.where(F.col("loaded_at") < F.lit(mark)), settings)
    return D.dictionary_changes(old, D.build_dictionary(label_files, file_rows, settings), settings)


def file_influence(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """How many names each usable file alone keeps in the dictionary, or gives their label."""
    label_files, file_rows = _inputs(spark, data_dir)
    usable = FL.file_schemas(label_files, file_rows, settings).where("usable")
    return D.file_influence(SC.valid_observations(label_files, file_rows, settings), usable, settings)


def split_spellings(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Names whose evidence is split over entries that differ only in accents."""
    return D.split_spellings(_dictionary_lazy(spark, data_dir, settings), settings)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model class index of each label."""
    return D.label_index(_dictionary_lazy(spark, data_dir))


# ---------------------------------------------------------------------------
# Scoring with the dictionary and the hash stand-in model


def decide_label(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The final decision rule applied to hash-model probabilities of reviewed names."""
    keys = (
        _read(spark, data_dir, "gold_labels")
        .select(T.normalize_lookup(F.col("name"), settings.first_token_only).alias("name_key"))
        .filter(F.col("name_key") != "")
        .distinct()
    )
    m, f, b = hash_probabilities(F.col("name_key"))
    probs = keys.select("name_key", m.alias("male_probability"), f.alias("female_probability"), b.alias("both_probability"))
    d = decide_rule(
        F.col("male_probability"),
        F.col("female_probability"),
        F.col("both_probability"),
        settings.min_confidence,
        settings.unisex_margin,
        settings.both_threshold,
    )
    return probs.select("*", d.label.alias("label"), d.confidence.alias("confidence"))


def _contact_keys(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return (
        _read(spark, data_dir, "contact_records")
        .select(T.normalize_lookup(F.col("full_name"), settings.first_token_only).alias("name_key"))
        .filter(F.col("name_key") != "")
        .distinct()
    )


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong hit, weak hit or miss for every user-table key."""
    return S.dictionary_lookup(_contact_keys(spark, data_dir), _dictionary(spark, data_dir))


def blend_probabilities(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Blended probabilities and decision for every weak dictionary entry."""
    routed = S.blend_weak_entries(_dictionary_lazy(spark, data_dir, settings), S.HashModel(), settings)
    return routed.select(
        "name_key",
        F.col("p_male").alias("male_probability"),
        F.col("p_female").alias("female_probability"),
        F.col("p_both").alias("both_probability"),
        "label",
        "confidence",
    )


def hybrid_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-field prediction record for every distinct user-table name."""
    return S.hybrid_predict(_read(spark, data_dir, "contact_records"), "full_name", _dictionary(spark, data_dir))


def split_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per name in every pasted list."""
    return S.split_name_lists(_read(spark, data_dir, "pasted_lists"))


def score_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """A prediction record for every name in every pasted list, also written as CSV."""
    records = S.score_name_lists(_read(spark, data_dir, "pasted_lists"), _dictionary(spark, data_dir))
    run = new_run_dir(spark, "score_name_lists")
    records = write_table(records, f"{run}/records")
    write_csv(records, f"{run}/pasted_lists_with_gender")
    return records


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 user records with the table's row and column counts."""
    return S.table_preview(_read(spark, data_dir, "contact_records"), "record_id")


def enrich_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled user table summarised by route and label."""
    enriched = S.enrich(_read(spark, data_dir, "contact_records"), "full_name", _dictionary(spark, data_dir))
    return S.route_summary(enriched)


def route_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled user table summarised by country, route and label."""
    enriched = S.enrich(_read(spark, data_dir, "contact_records"), "full_name", _dictionary(spark, data_dir))
    return S.route_summary_by_country(enriched)


def misspelled_names(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """For each user-table key without an entry, the best entry one typing error away."""
    key = T.normalize_lookup(F.col("full_name"), settings.first_token_only).alias("name_key")
    keys = _read(spark, data_dir, "contact_records").select(key).filter(F.col("name_key") != "")
    counted = keys.groupBy("name_key").agg(F.count(F.lit(1)).alias("records"))
    return SL.misspelled_names(counted, _dictionary(spark, data_dir, settings))


def country_differences(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Names whose evidence from one country gives another label than the dictionary."""
    dictionary, profiles, _ = build_dictionary_tables(spark, data_dir, settings, "country_differences")
    return U.country_differences(U.evidence_with("code", *_inputs(spark, data_dir), profiles, settings), dictionary, settings)


def label_shifts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Names whose label changed over the years, and the year of the change."""
    label_files, file_rows = _inputs(spark, data_dir)
    profiles = write_table(FL.file_profiles(label_files, file_rows, settings), f"{new_run_dir(spark, 'label_shifts')}/file_profiles")
    return U.label_shifts(U.evidence_with("year", label_files, file_rows, profiles, settings), settings)


def disputed_entries(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Dictionary names whose stored label most reviewers contradict."""
    evaluation = E.evaluation_set(_read(spark, data_dir, "gold_labels"), settings)
    return E.disputed_entries(evaluation, _dictionary_lazy(spark, data_dir, settings), settings)


# ---------------------------------------------------------------------------
# Evaluation against reviewed names, hash stand-in model


def _scored_evaluation(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    evaluation = E.evaluation_set(_read(spark, data_dir, "gold_labels"), settings)
    return E.score_evaluation(evaluation, _dictionary(spark, data_dir, settings), S.HashModel(), settings)


def calibrated_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of labels that reviewers confirm, for every confidence that the hybrid gives."""
    return C.calibrated_confidence(_scored_evaluation(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense confusion counts for the model and the hybrid."""
    return E.confusion_matrix(_scored_evaluation(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support for the model and the hybrid."""
    return E.classification_metrics(E.confusion_matrix(_scored_evaluation(spark, data_dir)))


def route_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the hybrid routed the evaluation set."""
    return E.route_rates(_scored_evaluation(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The hybrid scored under all threshold trials in one pass; winners are reported, not applied."""
    evaluation = E.evaluation_set(_read(spark, data_dir, "gold_labels"), settings)
    return E.threshold_sweep(evaluation, _dictionary(spark, data_dir, settings), S.HashModel(), settings)


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best trials by macro F1 and by ambiguous-class F1, and the top five."""
    return E.best_thresholds(threshold_sweep(spark, data_dir))


def ambiguous_class_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where truly ambiguous names went, with diagnostic notes."""
    return E.ambiguous_class_errors(_scored_evaluation(spark, data_dir))


def honest_hybrid_evaluation(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Hybrid metrics on names the dictionary has never seen."""
    evaluation = E.evaluation_set(_read(spark, data_dir, "gold_labels"), settings)
    return E.honest_hybrid_evaluation(evaluation, _dictionary(spark, data_dir, settings), S.HashModel(), settings)


# ---------------------------------------------------------------------------
# Enrichment of a user table through a saved bundle


def _enrich_through_bundle(spark: SparkSession, data_dir: str, bundle: Bundle, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    records = _read(spark, data_dir, "contact_records")
    enriched = S.enrich(records, "full_name", bundle.dictionary, bundle.model, bundle.settings)
    enriched = write_table(enriched, f"{run}/contact_records_enriched")
    write_csv(enriched, f"{run}/contact_records_with_gender")
    return enriched


def enrich_table(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every user record with the seven prediction columns, exported as CSV.

    The dictionary and the hash stand-in model are saved as a bundle and
    loaded back before scoring, as a separate scoring run would.
    """
    path = save_bundle(
        spark, f"{new_run_dir(spark, 'enrich_table')}/bundle", _dictionary(spark, data_dir, settings), S.HashModel(), settings
    )
    return _enrich_through_bundle(spark, data_dir, load_bundle(spark, path), "enrich_table")


def csv_export(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The enriched user table written as headed UTF-8 CSV with a byte-order mark; returns the files read back."""
    dictionary = _dictionary(spark, data_dir, settings)
    enriched = S.enrich(_read(spark, data_dir, "contact_records"), "full_name", dictionary, S.HashModel(), settings)
    path = write_csv(enriched, f"{new_run_dir(spark, 'csv_export')}/contact_records_with_gender")
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)


# ---------------------------------------------------------------------------
# Features and the fallback model


def char_ngrams(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every character n-gram of each dictionary key."""
    keys = _dictionary_lazy(spark, data_dir, settings).select("name_key")
    return keys.select("name_key", FT.char_ngrams(F.col("name_key"), settings.ngram_min, settings.ngram_max).alias("grams"))


def ngram_vocabulary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The n-gram vocabulary of the dictionary keys with tf, df and idf."""
    keys = _dictionary(spark, data_dir, settings).select("name_key")
    return FT.ngram_vocabulary(keys, settings)


def tfidf_features(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Unit-length TF-IDF weights of each dictionary key over the vocabulary."""
    keys = _dictionary(spark, data_dir, settings).select("name_key")
    vocabulary = write_table(FT.ngram_vocabulary(keys, settings), new_run_dir(spark, "vocabulary"))
    return FT.tfidf_features(keys, vocabulary, settings=settings)


def balanced_weights(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Evidence weight times the class-balancing factor for every dictionary entry."""
    return M.balanced_weights(_dictionary_lazy(spark, data_dir, settings), settings)


def _fitted(spark: SparkSession, data_dir: str, settings: Settings) -> tuple[DataFrame, M.FallbackModel, str]:
    """The dictionary, the model fitted on it, and the path of the bundle that holds both."""
    dictionary = _dictionary(spark, data_dir, settings)
    model = M.fit_classifier(dictionary.select("name_key", "label", "weight"), settings)
    path = save_bundle(spark, f"{new_run_dir(spark, 'fit_classifier')}/bundle", dictionary, model, settings)
    return dictionary, model, path


def _bundle(spark: SparkSession, data_dir: str, settings: Settings, path: str | None) -> Bundle:
    """The bundle saved at ``path``; without one, a bundle that is trained and saved first."""
    return load_bundle(spark, path or _fitted(spark, data_dir, settings)[2])


def fit_classifier(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Fit the fallback model on all dictionary entries, save it, and return its training-key probabilities."""
    dictionary, model, _ = _fitted(spark, data_dir, settings)
    probs = model.probabilities(dictionary.select("name_key"))
    return probs.select(
        "name_key",
        F.col("model_male").alias("male_probability"),
        F.col("model_female").alias("female_probability"),
        F.col("model_both").alias("both_probability"),
    )


def model_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, bundle: str | None = None
) -> DataFrame:
    """Fitted-model probabilities and argmax label for every reviewed name's key."""
    model = _bundle(spark, data_dir, settings, bundle).model
    keys = (
        _read(spark, data_dir, "gold_labels")
        .select(T.normalize_lookup(F.col("name"), settings.first_token_only).alias("name_key"))
        .filter(F.col("name_key") != "")
    )
    probs = model.probabilities(keys)
    return probs.select(
        "name_key",
        F.col("model_male").alias("male_probability"),
        F.col("model_female").alias("female_probability"),
        F.col("model_both").alias("both_probability"),
        argmax_label(F.col("model_male"), F.col("model_female"), F.col("model_both")).alias("predicted_label"),
    )


def model_only_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, bundle: str | None = None
) -> DataFrame:
    """Quality of the fitted model alone on reviewed names, by argmax."""
    model = _bundle(spark, data_dir, settings, bundle).model
    evaluation = E.evaluation_set(_read(spark, data_dir, "gold_labels"), settings).filter(F.col("name_key") != "")
    scored = model.score(evaluation)
    scored = scored.withColumn(
        "model_label", argmax_label(F.col("model_male"), F.col("model_female"), F.col("model_both"))
    )
    return E.model_only_metrics(scored)


def enrich_with_trained_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, bundle: str | None = None
) -> DataFrame:
    """Every user record labelled through a saved dictionary and trained model."""
    return _enrich_through_bundle(spark, data_dir, _bundle(spark, data_dir, settings, bundle), "enrich_with_trained_model")


def enrich_with_trained_model_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, bundle: str | None = None, out: str | None = None
) -> DataFrame:
    """User records labelled as they arrive, through one saved bundle.

    A run that is given an earlier run's ``bundle`` and ``out`` goes on where that one stopped.
    """
    saved = _bundle(spark, data_dir, settings, bundle)
    return ST.enrich_stream(
        spark,
        f"{data_dir.rstrip('/')}/contact_records.parquet",
        "full_name",
        saved.dictionary,
        saved.model,
        out or new_run_dir(spark, "enrich_with_trained_model_stream"),
        saved.settings,
    )


def score_lists_from_bundle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, bundle: str | None = None
) -> DataFrame:
    """A record for every name in every pasted list, through a saved bundle; also written as CSV."""
    saved = _bundle(spark, data_dir, settings, bundle)
    run = new_run_dir(spark, "score_lists_from_bundle")
    lists = _read(spark, data_dir, "pasted_lists")
    records = S.score_name_lists(lists, saved.dictionary, saved.model, saved.settings)
    records = write_table(records, f"{run}/records")
    write_csv(records, f"{run}/pasted_lists_with_gender")
    return records


def bundle_roundtrip(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Save the dictionary, model, vocabulary, classes and settings, load them, and compare scores.

    One row per distinct user-table key with the probabilities from the
    in-memory model and from the reloaded one.
    """
    dictionary, model, path = _fitted(spark, data_dir, settings)
    loaded = load_bundle(spark, path)
    keys = _contact_keys(spark, data_dir, settings)
    before = model.probabilities(keys)
    after = loaded.model.probabilities(keys).select(
        "name_key", *[F.col(f"model_{lab}").alias(f"loaded_{lab}") for lab in ("male", "female", "both")]
    )
    same_dictionary = loaded.dictionary.count() == dictionary.count()
    out = before.join(after, "name_key")
    return out.withColumn("dictionary_rows_match", F.lit(same_dictionary))


# ---------------------------------------------------------------------------
# Sampling for the training set


def target_class_mix(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Observed label shares of the dictionary and the rebalanced target mix."""
    sizes = SP.class_sizes(_dictionary(spark, data_dir, settings))
    mix = SP.target_class_mix(sizes, settings)
    return spark.createDataFrame(
        [(lab, obs, tgt) for lab, (obs, tgt) in mix.items()], "label string, observed_share double, target_share double"
    )


def weighted_stratified_sample(spark: SparkSession, data_dir: str, target: int = 5000) -> DataFrame:
    """An exact-size weighted sample of dictionary names, stratified by label."""
    entries = _dictionary(spark, data_dir).select("name_key", "label", "weight")
    return SP.weighted_stratified_sample(entries, target)


def unsampled_rows(spark: SparkSession, data_dir: str, target: int = 5000) -> DataFrame:
    """Dictionary names not drawn by the weighted sample."""
    entries = _dictionary(spark, data_dir).select("name_key", "label", "weight")
    sample = SP.weighted_stratified_sample(entries, target).checkpoint(eager=True)
    return SP.unsampled_rows(entries, sample)


def training_set(spark: SparkSession, data_dir: str, row_cap: int = 5000) -> DataFrame:
    """Training rows under the row cap; the sampling audit is written with them."""
    settings = DEFAULT.with_(max_model_rows=row_cap)
    rows, audit = SP.training_set(_dictionary(spark, data_dir, settings), settings)
    run = new_run_dir(spark, "training_set")
    rows = write_table(rows, f"{run}/rows")
    mix = audit.get("target_class_mix") or {}
    audit_rows = [(k, float(v)) for k, v in audit.items() if isinstance(v, (int, float, bool))]
    audit_rows += [(f"target_share_{k}", float(v)) for k, v in mix.items()]
    spark.createDataFrame(audit_rows, "item string, value double").write.mode("overwrite").parquet(f"{run}/audit")
    return rows


def stratified_split(spark: SparkSession, data_dir: str, row_cap: int = 5000) -> DataFrame:
    """Train/test assignment of the training rows, 80/20 per label."""
    rows = training_set(spark, data_dir, row_cap)
    return SP.stratified_split(rows)


# ---------------------------------------------------------------------------
# Whole training run


def train_and_evaluate(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The whole training job; returns model and hybrid metrics on the held-out split."""
    reports = TR.train_and_evaluate(spark, *_inputs(spark, data_dir), settings)
    return reports["metrics"]


def run_report(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The run's persisted report: one nested summary row, with the report tables beside it."""
    reports = TR.train_and_evaluate(spark, *_inputs(spark, data_dir), settings)
    return reports["summary"]


# ---------------------------------------------------------------------------
# Incremental and streaming upkeep


def dictionary_upsert(spark: SparkSession, data_dir: str, runs: int = 4, settings: Settings = DEFAULT) -> DataFrame:
    """Fold the lines into a stored dictionary over successive runs, by landing time.

    The run marks split the landing times into ``runs`` spans, so late chunks
    of a file are folded by a later run than its first lines.
    """
    label_files, file_rows = _inputs(spark, data_dir)
    state = new_run_dir(spark, "dictionary_upsert")
    # Run marks: approximate quantiles of the landing times, then the latest one; a bounded handful of values.
    fractions = [i / runs for i in range(1, runs)]
    bounds = file_rows.agg(
        F.percentile_approx("loaded_at", fractions, 10000).alias("q") if fractions else F.lit(None).alias("q"),
        F.max("loaded_at").alias("last"),
    ).first()
    marks = sorted(set((bounds.q or []) + [bounds.last])) if bounds.last is not None else [None]
    dictionary = None
    for mark in marks:
        dictionary = INC.upsert_run(spark, state, label_files, file_rows, mark, settings)
    return dictionary


def dictionary_stream(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The dictionary maintained from the file lines read as a stream."""
    label_files = _read(spark, data_dir, "label_files")
    state = new_run_dir(spark, "dictionary_stream")
    return ST.dictionary_stream(spark, state, label_files, f"{data_dir.rstrip('/')}/file_rows.parquet", settings)


def enrich_stream(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """User records labelled as they arrive, against a fixed dictionary and the hash stand-in model."""
    dictionary = _dictionary(spark, data_dir, settings)
    out = new_run_dir(spark, "enrich_stream")
    return ST.enrich_stream(
        spark, f"{data_dir.rstrip('/')}/contact_records.parquet", "full_name", dictionary, S.HashModel(), out, settings
    )
