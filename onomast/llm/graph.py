"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.session import new_run_dir, write_table


def _contract(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours (all larger ones, or the smaller ones) on its smallest neighbour."""
    near = links.select("high", "low")
    if both_ways:
        near = near.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    root = near.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    joined = near.join(root, "high")
    if both_ways:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
    return moved.where("high <> low").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every linked node but the roots.

    ``a`` and ``b`` are integer columns; self-links and nulls are ignored and
    repeated links count once. Each pass is written to the shared folder, so a
    lost executor repeats part of one pass only. The passes end when every
    component is a star around its smallest node, after a number of passes
    that grows with the logarithm of the longest path.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    state = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    state = write_table(state.distinct(), f"{folder}/0")
    passes = 0
    while True:
        # A star forest: no node hangs on two others, and no node that hangs on another carries any.
        hung = state.groupBy("high").agg(F.count(F.lit(1)).alias("n"))
        carrying = state.select(F.col("low").alias("high")).distinct().withColumn("carries", F.lit(1))
        if hung.join(carrying, "high", "left").where("n > 1 or carries = 1").isEmpty():
            return state.select(F.col("high").alias("node"), F.col("low").alias("root"))
        passes += 1
        state = write_table(_contract(_contract(state, True), False), f"{folder}/{passes}")
