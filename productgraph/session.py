"""Spark session settings and shared storage locations.

Jobs that checkpoint or store tables need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; it is
read from the session.  Only a local session without that setting gets a
private temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "productgraph",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh temporary folder; any other
    session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="productgraph-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for what later sessions go on with.

    This is the folder that ``spark.checkpoint.dir`` names.  Spark gives each
    session a new folder of its own in there, which `shared_dir` returns; state
    in that one would be lost with the session.  Without the setting, state
    lasts as long as the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else shared_dir(spark)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` for the input tables under ``source``, the same in every session.

    Keyed by a digest of the source path, so runs over different inputs never
    share stored state.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12]
    return f"{lasting_dir(spark)}/productgraph/{job}/{digest}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Writing a checkpoint runs a second job over the input; caching it for the
    duration of the write means the input is computed once.  The cache is
    released as soon as the files are written.
    """
    shared_dir(df.sparkSession)
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        return df.checkpoint(eager=True)          # the caller's cache already holds the input
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that are run in here drop their shuffle files when they end.

    Spark keeps them until the driver happens to collect its garbage, so those
    of a job's earlier steps would fill the disks while its later ones run.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` as written to a new folder in the shared checkpoint folder and read again.

    Compressed columns take far less disk than a checkpoint, and Spark knows
    their size, so that a small table is broadcast to a large one.
    """
    path = f"{shared_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    with dropped_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
