"""Session settings and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings the library is tuned for.  AQE re-plans joins and coalesces
# shuffle partitions at runtime; skew-join splitting keeps one hot station
# from serialising a whole stage.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for tables a job writes and reads back.

    This is the cluster's ``spark.checkpoint.dir``.  On a cluster the
    library never invents a machine-local folder: a job that must write
    fails clearly when no shared folder is configured.  Only a local-mode
    session (one machine) without the setting gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output")
    return path.rstrip("/")


# Paths written by ``materialize`` since the innermost ``temporary_tables`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what ``materialize`` writes inside the block when the block ends, or fails.

    For jobs that store their result elsewhere: what they return must not read these tables.
    """
    paths: list[str] = []
    token = _written.set(paths)
    try:
        yield
    finally:
        _written.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins run inside the block use rows that are dealt out by some of the join's columns.

    Spark otherwise deals both sides out again by all columns.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each table written inside the block as soon as it is written.

    Spark otherwise keeps them until the driver happens to collect its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df):
    """Write ``df`` once as Parquet to the shared folder and read it back.

    Used where one intermediate result feeds several branches of a plan
    (each union branch would otherwise recompute it from the scan).  Unlike
    ``Dataset.checkpoint`` this computes the input once, and the planner
    sees the written size.  The table lives on shared storage, so losing
    an executor does not lose it.  It stays there unless it is written inside
    ``temporary_tables``.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tidemark/intermediate/{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    # The schema is known, so the read-back needs no pass over the file footers.
    return spark.read.schema(df.schema).parquet(path)
