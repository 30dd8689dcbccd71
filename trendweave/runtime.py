"""Spark session setup and helpers for shared storage, checkpointing, caching and concurrent jobs."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from trendweave.sources.files import FileSystemClient

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()
_shipping_lock = threading.Lock()
_shipped_sessions = weakref.WeakSet()


def build_session(
    app_name: str = "trendweave", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and parallelism are left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Listing a few months of daily partitions on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
        # Capturing the Python call site of every column expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which all executors can access and which survives executor loss.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory when that is unset.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        shared_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not is_single_process(spark):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="trendweave-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip in the shared directory, so executors can import it without installing it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _shipping_lock:
        # A package loaded from a zip has already been distributed by spark-submit.
        if sc in _shipped_sessions or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_path = f"{scratch_folder(spark, package_dir.name)}.zip"
        FileSystemClient(spark).write_new_bytes(zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_sessions.add(sc)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_if_within_limit(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect a lookup table, or return None if it has more than ``limit`` rows and must be joined instead."""
    collected = rows.take(limit + 1)
    return collected if len(collected) <= limit else None


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently, so that jobs on independent tables share the cluster.

    Waits for all jobs to finish before raising the first error, so none is interrupted.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(_inherit_thread_properties(spark, job), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, job: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run ``job`` in a background thread and wait for it on exit. An error in the ``with`` block takes precedence."""
    with ThreadPoolExecutor(1) as pool:
        yield (future := pool.submit(_inherit_thread_properties(spark, job)))
    future.result()


def _inherit_thread_properties(
    spark: SparkSession, job: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap ``job`` to inherit the calling thread's job group, scheduler pool and tags."""
    return inheritable_thread_target(spark)(job)
