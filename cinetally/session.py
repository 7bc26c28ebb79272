"""Session settings and working folders."""

from __future__ import annotations

import atexit
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting), and the RocksDB state store
# so streaming state can grow beyond executor memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    # A task writes to several dates at once, so rows need no sorting by date first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Standard 64-bit timestamps in written parquet (cheaper to write than INT96).
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# For the length of a job that writes tables. Shuffle files go when their query ends, not when the
# driver next collects its garbage; streams write their state with the codec that packs it closest.
JOB_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
}


def build_session(app_name: str = "cinetally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def library_defaults(spark: SparkSession, *names: str):
    """Apply some of ``DEFAULT_CONF`` for a while to a session that may have been made elsewhere."""
    return _settings(spark, {name: DEFAULT_CONF[name] for name in names})


def saves_disk(job: Callable) -> Callable:
    """Run a job, whose first argument is the session, under ``JOB_CONF``."""
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with _settings(spark, JOB_CONF):
            return job(spark, *args, **kwargs)
    return run


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir``). With a local master, as in tests, a
    fresh local folder is created and registered when it is unset; a cluster's executors
    would each write to their own disk, so there it must be set.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cinetally-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run of a job."""
    base = checkpoint_root(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for an intermediate result, removed when this Python process ends.

    Lazy results may read it until then. On remote storage it stays, for the store's own
    expiry rules.
    """
    path = new_work_dir(spark, name)
    if "://" not in path or path.startswith("file:"):
        atexit.register(shutil.rmtree, path.removeprefix("file://").removeprefix("file:"),
                        ignore_errors=True)
    return path
