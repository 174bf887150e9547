"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for parsed timestamps,
# adaptive execution for runtime join selection, partition coalescing and
# splitting of skewed join partitions (one berthing can carry a tenth of
# all cargo rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app_name: str = "berthlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Without ``shuffle_partitions``, a local session gets 8 and a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``. Only a local-mode
    session without one gets a fresh temporary folder, since on a cluster a
    machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="berthlake-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared work root for one run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
