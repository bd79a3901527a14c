"""Spark session configuration and scratch storage shared by all executors."""

import io
import tempfile
import uuid
import weakref
import zipfile
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from scenelake.sources.control_files import ControlFileStore

PACKAGE_DIR = Path(__file__).resolve().parent

# Defaults, applied only to keys that are not already set on the session.
RECOMMENDED_CONF = {
    # Pages and index rows compress fifty-fold, so even a small input is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A row can hold a megabyte of pixels or JSON.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Tables have a partition directory per tile and month, and launching a task costs more than listing one.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Streaming state never expires, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_contexts_with_package = weakref.WeakSet()


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, apply the recommended defaults and ship the package to executors."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.sparkContext not in _contexts_with_package:
        _ship_package(spark)
        _contexts_with_package.add(spark.sparkContext)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, because only there is a temporary folder
    visible to every task.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlsplit(configured_dir).path.strip("/") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scenelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _ship_package(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    store = ControlFileStore(spark, get_checkpoint_dir(spark))
    name = f"scenelake-{uuid.uuid4().hex[:12]}.zip"
    store.add(name, buffer.getvalue())
    spark.sparkContext.addPyFile(store.uri(name))
