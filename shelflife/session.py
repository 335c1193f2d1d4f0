"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall times and adaptive plans.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

OUTPUT_DIR_KEY = "shelflife.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


_local_roots: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint`` into this
    folder. On a cluster it must be set by whoever starts the session; only a
    local-mode session without one gets a fresh local folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        if sc.applicationId not in _local_roots:
            _local_roots[sc.applicationId] = tempfile.mkdtemp(prefix="shelflife-")
        path = _local_roots[sc.applicationId]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession) -> str:
    """A fresh folder for the tables one job run writes.

    Taken from ``shelflife.output.dir`` when set, else under the shared
    checkpoint folder. Each call returns a new subfolder, so earlier
    snapshots are never changed.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or (checkpoint_dir(spark).rstrip("/") + "/shelflife-output")
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"
