"""Session settings and shared work folders.

Jobs that write tables, checkpoint lineage or keep streaming state need a
folder every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC wall clock for hour buckets and ISO
# text, adaptive execution for runtime re-planning and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may repeat a field; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

_OWN_ROOTS: dict[int, str] = {}


def build_session(master: str = "local[*]", app_name: str = "custlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on, on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.") and "stateStore" not in key:
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``. A local session without one
    gets its own temporary folder; any other session must configure it.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    key = id(spark.sparkContext)
    if key in _OWN_ROOTS:
        return _OWN_ROOTS[key]
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder on shared "
            "storage that every executor can reach")
    root = tempfile.mkdtemp(prefix="custlens-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    _OWN_ROOTS[key] = root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing at the work root."""
    conf = spark.sparkContext.getConf()
    if conf.get("spark.checkpoint.dir", None):
        return
    work_root(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
