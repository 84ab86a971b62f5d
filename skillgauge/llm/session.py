"""Getting a session ready for the operators of this subpackage."""

from __future__ import annotations

import os

import skillgauge
from pyspark.sql import SparkSession
from skillgauge.session import prepare, shared_dir

# Texts may be long, so that Spark's usual 10,000 rows at a time would take Python workers much memory.
ROWS_AT_A_TIME = "1000"


def ready(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, set the checkpoint directory and let Python workers on
    this machine import the library from where the session did.

    On a cluster the library must be installed on the executors or shipped with
    ``--py-files``.
    """
    context = prepare(spark).sparkContext
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_A_TIME)
    shared = shared_dir(spark)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared)
    here = os.path.dirname(os.path.dirname(os.path.abspath(skillgauge.__file__)))
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if here not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([here, *filter(None, paths)])
    return spark
