"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage or write intermediate tables do so under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage; only a local-mode session without it gets a fresh
temporary folder, so that tests and single-machine runs work unchanged.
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
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoints of iterative jobs are removed once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "inkline", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set to a fresh local one if unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="inkline-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/inkline/{name}-{uuid.uuid4().hex[:12]}"
