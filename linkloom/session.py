"""Session settings and the shared folder used for staged writes and run outputs.

Staged tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh temporary folder; a cluster session without it is an error, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "linkloom", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-checkpoints-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/linkloom-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return the frame that reads it.

    Used for small intermediate results (rule tables, label dimensions, link
    rollups) that several branches of a plan read: they are computed once, and
    the lineage is cut so a lost executor re-reads the files instead of
    recomputing upstream stages.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
