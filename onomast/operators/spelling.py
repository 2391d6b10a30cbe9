"""Dictionary entries one typing error away from names that the dictionary lacks.

Two keys are one typing error apart if one character is inserted, deleted or
replaced, or two neighbours are swapped. Then the keys become equal once at most one
character is deleted from each. So every key is indexed by itself and by each of its
single deletions, and an equi-join of the two indexes finds all pairs: no key is
compared with all entries. The deletions' places tell real errors from keys that differ more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weights that differ by no more than this share are equal.
EQUAL_WEIGHTS = 1e-9


def _deletions(keys: DataFrame, side: str) -> DataFrame:
    """A row for the key itself (place 0) and for each deleted character: the rest's hash, the place and the character."""
    key, length = F.col(f"{side}_key"), F.length(f"{side}_key")

    def without(place):
        rest = F.concat(key.substr(F.lit(1), place - 1), key.substr(place + 1, length))
        return F.struct(F.xxhash64(rest).alias("rest"), place.alias(f"{side}_place"), key.substr(place, F.lit(1)).alias(f"{side}_char"))

    whole = F.struct(F.xxhash64(key).alias("rest"), F.lit(0).alias(f"{side}_place"), F.lit("").alias(f"{side}_char"))
    variants = F.concat(F.array(whole), F.transform(F.sequence(F.lit(1), length), without))
    return keys.withColumn("variant", F.explode(variants)).select(*keys.columns, "variant.*")


def misspelled_names(counted: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The best suggestion for each missed key that has one.

    ``counted`` has each distinct non-empty ``name_key`` and how many ``records`` have it.
    Of several candidates the one with the largest weight wins, then the first key.
    """
    missed = counted.join(dictionary.select("name_key"), "name_key", "left_anti").withColumnRenamed("name_key", "missed_key")
    entries = dictionary.select(F.col("name_key").alias("entry_key"), "label", "confidence", "weight")
    missed_place, entry_place = F.col("missed_place"), F.col("entry_place")
    inserted_or_deleted = (missed_place == 0) | (entry_place == 0)
    replaced = missed_place == entry_place
    swapped = (F.abs(missed_place - entry_place) == 1) & (F.col("missed_char") == F.col("entry_char"))
    pairs = _deletions(missed, "missed").join(_deletions(entries, "entry"), "rest").where(inserted_or_deleted | replaced | swapped)
    pairs = pairs.select("missed_key", "records", "entry_key", "label", "confidence", "weight").distinct()
    # A key has a bounded number of candidates: those that one error can make of it.
    found = pairs.groupBy("missed_key", "records").agg(
        F.max("weight").alias("top"), F.collect_list(F.struct("entry_key", "label", "confidence", "weight")).alias("candidates")
    )
    heaviest = F.filter("candidates", lambda c: c["weight"] >= F.col("top") * (1 - EQUAL_WEIGHTS))
    found = found.withColumn("best", F.array_min(heaviest))
    return found.select(
        F.col("missed_key").alias("name_key"),
        F.col("best.entry_key").alias("suggested_key"),
        F.col("best.label").alias("suggested_label"),
        F.col("best.confidence").alias("suggested_confidence"),
        F.col("best.weight").alias("suggested_weight"),
        F.size("candidates").cast("bigint").alias("candidates"),
        "records",
    )
