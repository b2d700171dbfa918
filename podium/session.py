"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job expects from the session it runs in. AQE re-plans joins from
# runtime sizes, splits skewed join partitions and coalesces small shuffles.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # No Python call-site capture on every DataFrame call (error context only)
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "podium") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def is_local(master: str) -> bool:
    """Does everything run in one process?"""
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only a local session that names none gets a fresh temporary folder, so
    that ``DataFrame.checkpoint`` works; on a cluster executors would not
    find each other's files there, so that is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not is_local(spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = configured or tempfile.mkdtemp(prefix="podium-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's files."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "podium-runs", f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that ends in here, not only once its garbage is collected.

    For jobs of many steps that checkpoint what they need again: their disk
    then holds one step's shuffles, not those of all steps.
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
