"""Spark session settings and shared run-time helpers.

The warehouse runs on plain Spark: adaptive query execution re-plans joins and
shuffle sizes from runtime statistics, skewed join partitions are split, and
ANSI mode makes integer overflow raise instead of wrapping.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import SparkSession

# Default reporting and load time of the warehouse, used when a caller gives none.
DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0)

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Files of checkpoints that no DataFrame refers to any more are deleted.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "starhouse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with the warehouse's defaults.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 128-256 MB at the target scale; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it from the session if needed.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="starhouse-checkpoint-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before running "
        "jobs that assign surrogate keys"
    )


def warehouse_root(spark: SparkSession) -> str:
    """Folder under the session's warehouse where jobs keep their tables."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/starhouse"
