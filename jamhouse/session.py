"""Spark session setup, checkpointing and concurrent job execution."""

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from jamhouse.sources.folders import Folder

# Performance tuning only: results do not depend on these settings, the session time zone or ANSI mode.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("jamhouse").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="jamhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    return f"{shared_folder.path}/{shared_folder.new_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet and read them back. Use this instead of :func:`checkpoint` in loops.

    A checkpoint retains Spark's size estimate, which every join multiplies. After twenty iterations the estimate
    has millions of digits, and query planning stalls on the arithmetic. A Parquet scan reports its actual size.
    """
    path = new_scratch_path(rows.sparkSession, "iteration")
    rows.write.parquet(path)
    materialised_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialised_paths[materialised_df] = path
    return materialised_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`written`. They must not be read afterwards."""
    for df in dfs:
        parent_path, _, name = _materialised_paths.pop(df).rpartition("/")
        Folder(df.sparkSession, parent_path).remove_own(name)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results. All jobs finish before any error is raised."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
