"""Session helpers: a local session for development and shared run folders.

Jobs that write tables or checkpoints need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the jobs
read it from the session and never fall back to a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Session settings the jobs are written for: UTC wall clock, adaptive query
#: execution (partition coalescing and skew-join splitting) and ANSI casts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "pitwall") -> SparkSession:
    """Build (or reuse) a local session with the recommended settings.

    Meant for development and tests; on a cluster, build the session with the
    cluster's own master and pass ``RECOMMENDED_CONF``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names none: writing jobs must not
    guess a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
