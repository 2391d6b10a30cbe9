import pytest

from onomast.operators import scoring


@pytest.fixture
def dictionary(spark):
    return spark.createDataFrame(
        [("ann", "female", 9.0, "UCI", 0.0, 9.0, 0.0, 1.0)],
        "name_key string, label string, weight double, source string, male_score double, female_score double, both_score double, confidence double",
    )


def test_enrichment_keeps_the_users_columns(spark, dictionary):
    columns = ["name", "label", "confidence", "route", "p_male", "entry_label", "entry_male"]
    table = spark.createDataFrame([("Ann Lee", "KEEP", "c", "r", "p", "e", "m")], columns)
    row = scoring.enrich(table, "name", dictionary).first()
    assert [row[c] for c in columns] == ["Ann Lee", "KEEP", "c", "r", "p", "e", "m"]
    assert row.gender == "Female" and row.prediction_source == "Dictionary"
