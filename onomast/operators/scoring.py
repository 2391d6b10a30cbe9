"""Dictionary-first labelling of names, with a model fallback.

A name is normalised to its lookup key and joined to the dictionary:

* a strong entry (stored confidence at or over the minimum) answers from its
  score shares (route ``Dictionary``);
* a weak entry blends the model's probabilities with its shares (``Mixed``);
* no entry uses the model alone (``ML Model``);
* a name with an empty key gets a fixed "invalid" record.

The final label always comes from the probability rule of
:func:`onomast.functions.decisions.decide_label`; the stored label only
chooses the route. The dictionary join is an equi-join on the key that the
planner turns into a broadcast when the written dictionary is small and a
sort-merge join with skew splitting otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.functions.decisions import blend, decide_label, display_label, hash_probabilities, shares
from onomast.functions.text import normalize_lookup, split_name_list
from onomast.settings import DEFAULT, ROUTE_DICTIONARY, ROUTE_MIXED, ROUTE_MODEL, Settings

PREDICTION_COLUMNS = [
    "gender",
    "gender_confidence",
    "male_probability",
    "female_probability",
    "both_probability",
    "prediction_source",
    "normalized_name",
]
RECORD_COLUMNS = [
    "input_name",
    "normalized_name",
    "gender",
    "gender_confidence",
    "male_probability",
    "female_probability",
    "both_probability",
    "prediction_source",
    "notes",
]

NOTE_INVALID = "Input is empty or invalid after normalization."
NOTE_MIXED = "Used blended prediction from dictionary and ML model due weak dictionary confidence."
NOTE_MODEL = "Used ML model prediction."


def note_dictionary(source: Column) -> Column:
    return F.format_string("Matched dictionary lookup (%s) with strong confidence.", source)


class HashModel:
    """Stand-in fallback scorer: probabilities from the MD5 of the key.

    Use it to run and check routing and evaluation end to end before a model
    is trained; it carries no information about names.
    """

    kind = "hash"

    def score(self, df: DataFrame, key: str = "name_key", needed: Column | None = None) -> DataFrame:
        m, f, b = hash_probabilities(F.col(key))
        return df.withColumns({"model_male": m, "model_female": f, "model_both": b})


def with_lookup_key(df: DataFrame, name_column: str, settings: Settings = DEFAULT, key: str = "name_key") -> DataFrame:
    return df.withColumn(key, normalize_lookup(F.col(name_column), settings.first_token_only))


def entry_columns(dictionary: DataFrame, key: str = "name_key") -> DataFrame:
    """Dictionary entries as scoring reads them: the key and columns prefixed ``entry_``."""
    return dictionary.select(
        F.col("name_key").alias(key),
        F.col("label").alias("entry_label"),
        F.col("confidence").alias("entry_confidence"),
        F.col("source").alias("entry_source"),
        F.col("male_score").alias("entry_male"),
        F.col("female_score").alias("entry_female"),
        F.col("both_score").alias("entry_both"),
    )


def join_entries(df: DataFrame, dictionary: DataFrame, key: str = "name_key") -> DataFrame:
    """Left-join each row's key to its dictionary entry (prefixed ``entry_``)."""
    return df.join(entry_columns(dictionary, key), key, "left")


def match_kind(min_confidence: Column | float = DEFAULT.min_confidence) -> Column:
    conf = F.col("entry_confidence")
    mc = min_confidence if isinstance(min_confidence, Column) else F.lit(min_confidence)
    return F.when(conf.isNull(), F.lit("miss")).when(conf >= mc, F.lit("strong")).otherwise(F.lit("weak"))


def dictionary_lookup(keys: DataFrame, dictionary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Strong hit, weak hit or miss for each key."""
    j = join_entries(keys.select("name_key"), dictionary)
    return j.select(
        "name_key",
        match_kind(settings.min_confidence).alias("match"),
        F.col("entry_label").alias("stored_label"),
        F.col("entry_confidence").alias("stored_confidence"),
    )


def needs_model(min_confidence: Column | float = DEFAULT.min_confidence, key: str = "name_key") -> Column:
    """Rows whose answer uses the model: a non-empty key without a strong entry."""
    return (F.col(key) != "") & (match_kind(min_confidence) != "strong")


def route_columns(
    key: str = "name_key",
    settings: Settings = DEFAULT,
    min_confidence: Column | float | None = None,
    unisex_margin: Column | float | None = None,
    both_threshold: Column | float | None = None,
) -> dict[str, Column]:
    """Route, probabilities, label and confidence from joined entry and model columns."""
    mc = settings.min_confidence if min_confidence is None else min_confidence
    um = settings.unisex_margin if unisex_margin is None else unisex_margin
    bt = settings.both_threshold if both_threshold is None else both_threshold
    kind = match_kind(mc)
    invalid = F.col(key) == ""
    share = shares(F.col("entry_male"), F.col("entry_female"), F.col("entry_both"))
    model = (F.col("model_male"), F.col("model_female"), F.col("model_both"))
    mixed = blend(model, share, settings)
    route = (
        F.when(invalid, F.lit(ROUTE_MODEL))
        .when(kind == "strong", F.lit(ROUTE_DICTIONARY))
        .when(kind == "weak", F.lit(ROUTE_MIXED))
        .otherwise(F.lit(ROUTE_MODEL))
    )
    fixed = (F.lit(0.0), F.lit(0.0), F.lit(1.0))
    probs = []
    for i in range(3):
        probs.append(
            F.when(invalid, fixed[i])
            .when(kind == "strong", share[i])
            .when(kind == "weak", mixed[i])
            .otherwise(model[i])
        )
    decision = decide_label(probs[0], probs[1], probs[2], mc, um, bt)
    label = F.when(invalid, F.lit("both")).otherwise(decision.label)
    confidence = F.when(invalid, F.lit(0.0)).otherwise(decision.confidence)
    return {
        "route": route,
        "p_male": probs[0],
        "p_female": probs[1],
        "p_both": probs[2],
        "label": label,
        "confidence": confidence,
    }


def predict_keys(
    df: DataFrame, dictionary: DataFrame, model=None, settings: Settings = DEFAULT, key: str = "name_key"
) -> DataFrame:
    """Route and label rows that already carry a lookup key.

    Adds ``route``, ``p_male``, ``p_female``, ``p_both``, ``label``,
    ``confidence`` and the entry's ``entry_source``.
    """
    return _routed(join_entries(df, dictionary, key), model, settings, key)


def _routed(joined: DataFrame, model, settings: Settings, key: str = "name_key") -> DataFrame:
    model = model or HashModel()
    j = model.score(joined, key=key, needed=needs_model(settings.min_confidence, key))
    return j.withColumns(route_columns(key, settings)).drop("model_male", "model_female", "model_both")


def blend_weak_entries(dictionary: DataFrame, model=None, settings: Settings = DEFAULT) -> DataFrame:
    """Route and label the weak entries from their own scores, without looking them up again."""
    weak = entry_columns(dictionary).filter(F.col("entry_confidence") < settings.min_confidence)
    return _routed(weak, model, settings)


def prediction_record(df: DataFrame, input_col: str = "input_name", key: str = "name_key") -> list[Column]:
    """The nine-field prediction record from routed rows."""
    notes = (
        F.when(F.col(key) == "", F.lit(NOTE_INVALID))
        .when(F.col("route") == ROUTE_DICTIONARY, note_dictionary(F.col("entry_source")))
        .when(F.col("route") == ROUTE_MIXED, F.lit(NOTE_MIXED))
        .otherwise(F.lit(NOTE_MODEL))
    )
    return [
        F.col(input_col).alias("input_name"),
        F.col(key).alias("normalized_name"),
        display_label(F.col("label")).alias("gender"),
        F.col("confidence").cast("double").alias("gender_confidence"),
        F.col("p_male").cast("double").alias("male_probability"),
        F.col("p_female").cast("double").alias("female_probability"),
        F.col("p_both").cast("double").alias("both_probability"),
        F.col("route").alias("prediction_source"),
        notes.alias("notes"),
    ]


def hybrid_predict(
    names: DataFrame, name_column: str, dictionary: DataFrame, model=None, settings: Settings = DEFAULT
) -> DataFrame:
    """One prediction record per distinct name (null is one name, the invalid one)."""
    distinct = names.select(F.col(name_column).alias("input_name")).distinct()
    keyed = with_lookup_key(distinct, "input_name", settings)
    routed = predict_keys(keyed, dictionary, model, settings)
    return routed.select(*prediction_record(routed))


def enrich(df: DataFrame, name_column: str, dictionary: DataFrame, model=None, settings: Settings = DEFAULT) -> DataFrame:
    """Append the seven prediction columns to every row of any table.

    Every row and duplicate is kept. Prediction columns that already exist
    are overwritten in place; the others are appended. Rows with the same
    name get the same prediction because everything is a function of the
    lookup key.
    """
    if name_column not in df.columns:
        raise KeyError(f"Column '{name_column}' not found in the table.")
    key = "_onomast_key"
    # The user's row travels as one value, so its column names can't meet those used on the way.
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    keyed = df.select(row.alias("_onomast_row"), normalize_lookup(F.col(f"`{name_column}`"), settings.first_token_only).alias(key))
    routed = predict_keys(keyed, dictionary, model, settings, key=key)
    values = {
        "gender": display_label(F.col("label")),
        "gender_confidence": F.col("confidence").cast("double"),
        "male_probability": F.col("p_male").cast("double"),
        "female_probability": F.col("p_female").cast("double"),
        "both_probability": F.col("p_both").cast("double"),
        "prediction_source": F.col("route"),
        "normalized_name": F.col(key),
    }
    out = [values[c].alias(c) if c in values else F.col("_onomast_row").getField(c).alias(c) for c in df.columns]
    out += [values[c].alias(c) for c in PREDICTION_COLUMNS if c not in df.columns]
    return routed.select(*out)


def split_name_lists(lists: DataFrame, text_column: str = "text", id_column: str = "list_id") -> DataFrame:
    """One row per name in each pasted list, with its 0-based position among kept pieces."""
    return lists.select(
        id_column, F.posexplode(split_name_list(F.col(text_column))).alias("pos", "name")
    ).select(id_column, F.col("pos").cast("int"), "name")


def score_name_lists(
    lists: DataFrame, dictionary: DataFrame, model=None, settings: Settings = DEFAULT, id_column: str = "list_id"
) -> DataFrame:
    """A prediction record for every piece of every pasted list."""
    pieces = with_lookup_key(split_name_lists(lists, id_column=id_column), "name", settings)
    routed = predict_keys(pieces, dictionary, model, settings)
    return routed.select(id_column, "pos", *prediction_record(routed, input_col="name"))


def route_summary(enriched: DataFrame) -> DataFrame:
    """Rows, distinct keys and mean confidence per (route, displayed label)."""
    return enriched.groupBy("prediction_source", "gender").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("normalized_name").alias("distinct_keys"),
        F.avg("gender_confidence").alias("mean_confidence"),
    )


def route_summary_by_country(enriched: DataFrame, country: str = "country") -> DataFrame:
    """Per (country, route, displayed label): rows, invalid names, distinct keys, mean confidence and share of the country.

    Many rows outside the dictionary's route show where it covers names poorly.
    """
    found = enriched.groupBy(country, "prediction_source", "gender").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("normalized_name") == "").alias("invalid_rows"),
        F.count_distinct("normalized_name").alias("distinct_keys"),
        F.avg("gender_confidence").alias("mean_confidence"),
    )
    # A few rows for each country, so the window is small.
    return found.withColumn("country_share", F.col("rows") / F.sum("rows").over(Window.partitionBy(country)))


def table_preview(df: DataFrame, order_column: str, rows: int = 20) -> DataFrame:
    """The first rows by ``order_column`` with the table's row and column counts."""
    n = df.count()
    head = df.orderBy(order_column).limit(rows)
    return head.withColumns(
        {"row_count": F.lit(n).cast("bigint"), "column_count": F.lit(len(df.columns)).cast("int")}
    )


# SQL stating the expected result (DuckDB, tables registered as views under their names).

# White space as Python's str.strip() sees it, in RE2 syntax.
_RE2_WHITESPACE = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

SPLIT_NAME_LISTS_SQL = f"""
WITH pieces AS (
    SELECT list_id,
           list_filter(
               list_transform(string_split(regexp_replace(text, '[\\n;]', ',', 'g'), ','),
                              lambda x: regexp_replace(x, '^{_RE2_WHITESPACE}+|{_RE2_WHITESPACE}+$', '', 'g')),
               lambda x: x <> '') AS names
    FROM pasted_lists
)
SELECT list_id, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS pos, unnest(names) AS name
FROM pieces
"""

TABLE_PREVIEW_SQL = """
SELECT *,
       (SELECT count(*) FROM contact_records) AS row_count,
       CAST(6 AS INTEGER) AS column_count
FROM contact_records
ORDER BY record_id
LIMIT 20
"""
