"""Session-level helpers: where jobs write, size-checked broadcasts, and the package on the executors."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark setting that overrides where jobs write their tables.
OUTPUT_DIR_CONF = "spark.onomast.output.dir"

PACKAGE = Path(__file__).resolve().parent
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that they need no copy installed."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        target = tempfile.mkdtemp(prefix="onomast-package-")
        context.addPyFile(shutil.make_archive(f"{target}/onomast_package", "zip", PACKAGE.parent, PACKAGE.name))
        _shipped.add(context.applicationId)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    The setting is read from the session and also made the context's
    checkpoint folder. Only a local-mode session without the setting (a single
    machine, as in tests) gets a fresh folder of its own; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    shared by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder to write to: set spark.checkpoint.dir (or " + OUTPUT_DIR_CONF + ") on the session"
            )
        configured = tempfile.mkdtemp(prefix="onomast-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/onomast"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared output root."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and return it read back.

    Reading the written files back cuts the lineage, so later steps and the
    caller's actions start from stable files instead of recomputing the plan,
    and a lost executor only costs the tasks of the stage it was running.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, row_upper_bound: int, limit: int) -> DataFrame:
    """Hint a broadcast only when a proven upper bound on the rows is small.

    ``row_upper_bound`` must come from something cheaper than computing
    ``df`` (for example the row count of the listing it was derived from).
    Beyond the limit the join is left to the planner and adaptive execution.
    """
    return F.broadcast(df) if row_upper_bound <= limit else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in its store; a store that can't be reached is an error."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one task per core.

    A table stored as a few large row groups scans in a few tasks; when the
    scan yields fewer partitions than the cluster's default parallelism the
    rows are dealt round-robin over that many. Inputs that already arrive in
    many splits, as large tables do, are left alone.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
