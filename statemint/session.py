"""Session settings and the shared work folder.

Write jobs keep their outputs (CSV files, manifest rows, import batches,
ledger snapshots, checkpoints) below the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import sys
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for; see README "Running at scale".
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app: str = "statemint", **conf) -> SparkSession:
    """A session with the recommended settings (for scripts and tests)."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs, read from the session.

    ``spark.checkpoint.dir`` wins, then the context's checkpoint folder.  A
    local session with neither gets a new temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    folder = tempfile.mkdtemp(prefix="statemint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors can run them
    without the package installed on their Python path."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
