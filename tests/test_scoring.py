import pytest
from pyspark.sql import functions as F

from onomast.operators import dictionary as D
from onomast.operators import scoring as S
from onomast.session import read_table


def test_enrich_keeps_every_row_and_overwrites_gender(spark, small):
    label_files, file_rows = read_table(spark, small, "label_files"), read_table(spark, small, "file_rows")
    dictionary = D.build_dictionary(label_files, file_rows)
    records = read_table(spark, small, "contact_records")
    out = S.enrich(records, "full_name", dictionary)
    assert out.count() == records.count()
    assert out.columns[:6] == records.columns
    assert out.columns[6:] == S.PREDICTION_COLUMNS[1:]
    per_name = out.groupBy("full_name").agg(F.countDistinct("gender", "gender_confidence").alias("n"))
    assert per_name.filter(F.col("n") > 1).count() == 0
    nulls = out.filter(F.col("full_name").isNull()).select("gender", "prediction_source", "normalized_name").distinct().collect()
    assert all((r.gender, r.prediction_source, r.normalized_name) == ("Both / Unisex", "ML Model", "") for r in nulls)


def test_enrich_rejects_unknown_column_and_handles_empty(spark, small):
    label_files, file_rows = read_table(spark, small, "label_files"), read_table(spark, small, "file_rows")
    dictionary = D.build_dictionary(label_files, file_rows)
    records = read_table(spark, small, "contact_records")
    with pytest.raises(KeyError, match="nickname"):
        S.enrich(records, "nickname", dictionary)
    empty = S.enrich(records.limit(0), "full_name", dictionary)
    assert empty.count() == 0 and len(empty.columns) == 12


def test_pasted_lists_keep_order_and_invalid_pieces(spark):
    lists = spark.createDataFrame([(1, "Ana\nBo; Cy,, Ana"), (2, "123, Ann"), (3, "   ")], "list_id long, text string")
    empty_dictionary = D.empty_dictionary(spark)
    rows = S.score_name_lists(lists, empty_dictionary).orderBy("list_id", "pos").collect()
    assert [(r.list_id, r.pos, r.input_name) for r in rows] == [(1, 0, "Ana"), (1, 1, "Bo"), (1, 2, "Cy"), (1, 3, "Ana"), (2, 0, "123"), (2, 1, "Ann")]
    assert rows[0][3:] == rows[3][3:]
    assert rows[4].notes == S.NOTE_INVALID and rows[4].both_probability == 1.0
