import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from onomast.operators.ranking import row_number_by


def _entries(spark, sizes):
    rows = []
    for label, n in sizes.items():
        for i in range(n):
            rows.append((f"{label}{i}", label, float(1 + i % 7), 0.9))
    return spark.createDataFrame(rows, "name_key string, label string, weight double, confidence double")


def test_row_numbers_match_a_window(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 3).cast("string").alias("g"), ((F.col("id") * 7919) % 101).alias("v"), F.col("id").alias("k")
    )
    ours = row_number_by(df, ["g"], [F.col("v").desc(), F.col("k")], name="rn", num_partitions=7)
    window = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "k")))
    assert sorted(ours.select("k", "rn").collect()) == sorted(window.select("k", "rn").collect())
