"""Spark session defaults and the shared folder for checkpoints and stored tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoint files of a session are removed once nothing references them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "weekcast", conf: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state (``spark.checkpoint.dir``).

    Falls back to the SparkContext checkpoint directory.  On a cluster it fails
    when neither is set, since a machine-local folder would not survive a lost
    executor; a single-machine (``local``) session gets a fresh folder of its own.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="weekcast-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")
