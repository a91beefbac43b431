"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the package relies on. Plan-time broadcasts are off:
# a side is broadcast only after AQE has measured it at run time and found it
# under the adaptive threshold; otherwise joins stay sort-merge. AQE also
# splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins on (facility id, x) may reuse a partitioning on the facility id.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Ticket JSON with a repeated key parses, the last value winning.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming de-duplication state (one key per ticket) lives in RocksDB, off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "pricedocs",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or the
    one set on the SparkContext), visible to every executor. Only when neither
    is set, as in a local test session, a fresh local folder is created. The
    SparkContext is given the folder as its checkpoint directory if it has none,
    so that ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and jdir.isDefined():
        root = jdir.get()
    if not root:
        root = tempfile.mkdtemp(prefix="pricedocs-")
    if not jdir.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared work root."""
    path = f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
