"""Session helpers: UTC clock, adaptive execution and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every fanforge plan relies on. Timestamps are instants and all
# calendar logic (months, days, hours) is UTC. Adaptive execution re-plans
# joins at runtime and splits skewed partitions: one customer may own a tenth
# of all activity rows.
#
# Texts, pages and documents go to Python in Arrow batches. Bounding these by bytes
# keeps a worker's memory the same however many rows a task has, and however long they are.
BATCH_BYTES = 4 << 20
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to a session and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the ``spark.checkpoint.dir`` setting of the session, else from
    the folder set on the SparkContext with ``setCheckpointDir``. Jobs that
    write tables or cut lineage place their output below it, so that every
    executor sees the same files. It is an error to run such a job without one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fanforge/{name}-{uuid.uuid4().hex[:12]}"
