"""Spark session settings and the shared working folder for jobs that persist state."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyarrow import fs
from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC session time (dates and hour
# windows are defined in UTC), adaptive execution for runtime re-planning and skew
# splitting, Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def scale_settings(total_cores: int, input_bytes: int, *, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for running the jobs over ``input_bytes`` of logs on ``total_cores`` cores.

    - shuffle partitions: enough for every partition to stay near
      ``target_partition_bytes`` of input (at least two waves of tasks); adaptive
      execution then merges small partitions and splits skewed ones;
    - scan splits of ``target_partition_bytes`` so map tasks fit executor memory;
    - streaming state in RocksDB with changelog checkpointing, so per-key state larger
      than memory (seen offsets, waiting receipts, word totals) spills to local disk
      and each micro-batch uploads only what changed.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    On a cluster the master comes from spark-submit and ``master`` stays None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, result tables of streaming jobs and lineage cuts all live
    here, so they survive the loss of any executor. The setting must name storage
    every node sees; it is never replaced by a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir (or call "
                           "SparkContext.setCheckpointDir) to shared storage")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, for Python code in tasks, and the path in it."""
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{os.path.abspath(path)}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Steps that run Python on executors (pandas functions, per-task writers, the sharded
    source) need ``eventide`` there. Where it is installed on the executors this is
    harmless; otherwise every executor gets a copy of the package as a zip file.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="eventide-package-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(package.rglob("*.py")):
            file.write(source, source.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)


def materialize(df, job: str):
    """Write ``df`` once to a table under the checkpoint root and read it back.

    Used where an intermediate result is read several times (multi-pass operators) and
    recomputing it would repeat scans and shuffles; it also cuts the lineage, so a lost
    executor does not replay the whole upstream plan.
    """
    path = new_run_dir(df.sparkSession, f"stage/{job}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
