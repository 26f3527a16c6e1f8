"""Session settings and the shared work folder jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle partitions,
# splits skewed join partitions (one seller can hold a tenth of all lines) and turns joins
# into broadcast joins only when the measured side is small.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (running totals per seller and day, per seller and order) grows
    # with the data; RocksDB keeps it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "mercato", master: str | None = None, conf: dict | None = None):
    """Create (or get) a session with the settings above; ``conf`` overrides them.

    Settings already given at submit time win over the defaults here.
    """
    from pyspark import SparkConf

    submitted = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_CONF.items():
        if not submitted.contains(k):
            builder = builder.config(k, v)
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store) so that
    every executor and a restarted driver see the same files. Only when the setting is
    absent, as in a local test session, a private folder is created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="mercato-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/mercato/{job}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"
