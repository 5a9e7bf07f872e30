"""Session settings and the shared working folder for checkpoints and sinks."""

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every phredflow job relies on: UTC dates, adaptive execution for skewed
# joins and aggregates, and streaming state (export dedupe keys, serving upserts,
# daily windows) kept in RocksDB on executor disk rather than on the JVM heap, with
# changelog checkpoints so each batch uploads only the keys it changed. A
# checkpoint keeps the state store it was started with.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "phredflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    Jobs write sinks, snapshots and checkpoints under it, so it must be shared
    storage every executor reaches. Only a local-mode session without one gets a
    fresh folder of its own on this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running phredflow jobs")
        root = tempfile.mkdtemp(prefix="phredflow-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of `job`, under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Queries started inside have `n` shuffle partitions; with None, as many as the session has."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(n or before))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def plain_path(path: str) -> str:
    """The path without scheme and host, as it ends every full name of a file under it."""
    return "/" + path.split("://", 1)[-1].split("/", 1)[-1] if "://" in path else path.removeprefix("file:")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    if not exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(p)]


__all__ = ["build_session", "shared_root", "run_folder", "shuffle_partitions", "plain_path", "exists", "children"]
