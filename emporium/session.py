"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew-join
# splitting and broadcast conversion from measured sizes) and a fixed session
# time zone, so that any zone-aware conversion gives the same answer everywhere.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's partition also where a later step then has to shuffle again.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "emporium",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` so that one shuffle partition holds roughly
    100-200 MB at the data's scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    # Streaming state (per-key survivors, rows seen) kept off the JVM heap.
    settings["spark.sql.streaming.stateStore.providerClass"] = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime settings of SESSION_DEFAULTS on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Written layers, model files and streaming checkpoints live below it. When
    the setting is missing and the session runs in local mode, a fresh private
    folder is created and registered; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="emporium-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
