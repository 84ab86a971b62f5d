"""Session settings and the shared working folder.

Every job calls :func:`prepare` so that the run does not depend on how the session was
built: the settings below can all be changed at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, JSON objects with repeated keys keeping the
# last value, and adaptive execution (coalescing, skew-join splitting).
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the run-time settings the library depends on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_SETTING, None)
    if value:
        return value
    try:
        sc = spark.sparkContext
        value = sc.getConf().get(CHECKPOINT_SETTING, None)
        if not value:
            current = sc._jsc.sc().getCheckpointDir()
            value = current.get() if current.isDefined() else None
    except Exception:  # Spark Connect sessions have no SparkContext
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the checkpoint directory
    set on the SparkContext).

    On a cluster one of them must be set, since a machine-local folder would not be seen
    by the executors. In local mode, when neither is set, a fresh folder under the system
    temporary directory becomes the checkpoint directory.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    try:
        master = spark.sparkContext.master
    except Exception:
        master = ""
    if not str(master).startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skillgauge-"))
    return _configured_checkpoint_dir(spark).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/skillgauge/{name}-{uuid.uuid4().hex[:12]}"
