"""Intermediate tables of one run, deleted as soon as no later step reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onomast.session import new_run_dir, write_table


class Scratch:
    """A fresh folder for one run's intermediate tables."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = new_run_dir(spark, job)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it read back."""
        self._written.add(name)
        return write_table(df, f"{self._folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote; everything made from them must have been written before."""
        for name in names:
            self._written.remove(name)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
