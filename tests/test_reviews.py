"""Small hand-made tables; all names are invented for the tests."""
from onomast.operators import scoring as S


def test_route_summary_by_country(spark):
    rows = [("DE", "Dictionary", "Male", 0.8, "a"), ("DE", "Dictionary", "Male", 0.6, "a"), ("DE", "ML Model", "Both / Unisex", 0.0, ""), ("FR", "Mixed", "Male", 0.5, "b")]
    table = spark.createDataFrame(rows, "country string, prediction_source string, gender string, gender_confidence double, normalized_name string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in S.route_summary_by_country(table).collect()}
    assert got["DE", "Dictionary", "Male"][:3] == (2, 0, 1) and abs(got["DE", "Dictionary", "Male"][3] - 0.7) < 1e-12
    assert got["DE", "ML Model", "Both / Unisex"] == (1, 1, 1, 0.0, 1 / 3)
    assert got["FR", "Mixed", "Male"] == (1, 0, 1, 0.5, 1.0)
