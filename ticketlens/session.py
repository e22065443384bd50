"""Session helpers: a sensible local session and the shared work folder of a cluster."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every ticketlens job relies on. Adaptive execution re-plans joins and coalesces
#: shuffle partitions at run time; UTC keeps calendar fields independent of the machine.
#: Streaming state lives in RocksDB on local disk with changelog checkpoints, not on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "ticketlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster pass the master URL of the cluster, or ``None`` to keep the one given to
    ``spark-submit``, and leave ``shuffle_partitions`` unset so that adaptive execution
    sizes shuffles from the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Jobs that
    write intermediate tables or streaming checkpoints place them under it, so a lost executor
    or a restarted driver finds them again. A machine-local folder would not survive that, so
    only a session on a local master gets one when nothing is configured.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="run-")  # driver and executors are one process here
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a folder every executor can reach.")
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
