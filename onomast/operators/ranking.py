"""Exact row numbers over a global or per-group order, without a one-task window.

``Window.partitionBy(label).orderBy(...)`` puts each group in one task, and an
unpartitioned window puts the whole table in one task. Here the rows are
range-partitioned on (group, order) instead, so a large group spans many
tasks. Each task numbers its rows locally; a small table of per-task counts
(one row per task and group) turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.session import checkpoint_dir


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_number_by(
    df: DataFrame,
    groups: list[str],
    order: list[Column | str],
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group by ``order``.

    ``order`` must be a total order within a group (end it with a unique
    key), so the numbering is reproducible. The ranged rows are checkpointed
    to the shared checkpoint folder, which fixes their partitioning for the
    two passes and survives the loss of an executor.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + [_as_col(o) for o in order]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per (task, group): at most tasks + groups - 1 rows.
    stats = ranged.groupBy("_pid", *groups).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.select("_pid", *groups, "_first", "_offset")
    numbered = ranged.join(F.broadcast(stats), ["_pid", *groups]) if groups else ranged.join(F.broadcast(stats), "_pid")
    numbered = numbered.withColumn(name, F.col("_offset") + (F.col("_idx") - F.col("_first")) + F.lit(1))
    return numbered.drop("_pid", "_idx", "_first", "_offset")
