"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for: adaptive execution (coalescing and
# skew-join splitting), UTC so that dates and timestamps mean the same on every
# executor, and dynamic partition overwrite so a rerun replaces only the
# partitions it writes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and stream progress below it, so the
    folder must be visible to every executor (a distributed file system on a
    cluster). It is read from the session, never invented here.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path


def table_dir(spark: SparkSession, name: str, *made_from: object) -> str:
    """The stable location of a named output table below the configured folder.

    ``made_from`` names the input folder and the parameters of the job: each
    combination has its own table, and a rerun replaces that one. Spark gives
    every session a folder of its own inside the configured one; tables lie
    beside these, so that later sessions find them.
    """
    configured = os.path.dirname(shared_dir(spark).rstrip("/"))
    key = hashlib.sha1(repr(made_from).encode("utf-8")).hexdigest()[:12]
    return os.path.join(configured, "courtline", "tables", name, key)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return os.path.join(shared_dir(spark), "courtline", "runs", job, uuid.uuid4().hex)
