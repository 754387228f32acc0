"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Spark's default Parquet timestamp type is slow to write and does not support predicate pushdown.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **PARQUET_TIMESTAMP_SETTINGS,
    # Keep streaming window and join state on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings as defaults. They do not affect results."""
    # Recording the Python call site of every expression slows down each micro-batch noticeably.
    settings = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("claimloom").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_isolated_session(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a per-job session with the settings of ``spark``, falling back to ``defaults``."""
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited.get(key) != value:
            session.conf.set(key, value)
    return session


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Make this package importable by local Python workers. On a cluster, use ``--py-files``."""
    if _is_local(spark):
        package_root = str(Path(__file__).resolve().parents[1])
        spark.sparkContext.environment.setdefault("PYTHONPATH", package_root)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Submit independent Spark jobs concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
