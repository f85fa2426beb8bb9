"""Session defaults and shared state locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with
# skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming progress.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only when
    that is unset does it fall back to a folder beside the session's
    warehouse, and registers it as the checkpoint folder so later
    ``checkpoint()`` calls use the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_fleetlake_state"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique sub-folder of :func:`state_root` for one run."""
    return f"{state_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
