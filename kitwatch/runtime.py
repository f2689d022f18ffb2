"""Spark session setup, shared scratch storage and common execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Thread
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kitwatch.sources.store import StagingFolder, Folder

T = TypeVar("T")
Materializer = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_JOBS = 8
OBSERVATION_TIMEOUT_SECONDS = 30
TASK_BYTES = 128 << 20

_parent_scope: ContextVar[StagingScope | None] = ContextVar("adopter", default=None)

REQUIRED_CONF = {
    # Without this, a duplicate key in a JSON object would cause the whole export file to be rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let the directory tree source push down filters and fully catch up after an interrupted batch.
    "spark.sql.python.filterPushdown.enabled": "true",
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}
# Not required for correctness; these improve performance and skew handling.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the required and recommended config; callers set master and resources."""
    return SparkSession.builder.appName("kitwatch").config(
        map=REQUIRED_CONF | RECOMMENDED_CONF
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the required config to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def use_active_session(spark: SparkSession) -> Iterator[None]:
    """Set ``spark`` as the current thread's active session for the duration of the block."""
    session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kitwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/kitwatch/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so multiple consumers can reuse the result, even after executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a staging table and read it back.

    Unlike a checkpoint, the table has accurate size statistics, so size estimates don't compound
    across loop iterations. It also supports partition and column pruning.
    """
    if parent_scope := _parent_scope.get():
        return parent_scope.stage(rows, *partition_by)
    return _stored(rows, new_scratch_path(rows.sparkSession, "stage"), partition_by)


def materialize_with_metrics(
    store: Materializer, rows: DataFrame, *metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` with ``store`` and collect named aggregate metrics in the same pass."""
    observation, metrics = Observation(), {}
    materialized_df = store(rows.observe(observation, *metric_exprs))
    # Metrics arrive as a listener event, which a heavily loaded cluster may drop.
    metrics_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_TIMEOUT_SECONDS)
    return (
        materialized_df,
        dict(metrics) or materialized_df.select(*metric_exprs).first().asDict(),
    )


class StagingScope:
    """Context manager that deletes its staging tables on exit, except those passed to :meth:`keep`.

    A DataFrame used after the block must read only kept tables, or be passed to :func:`stage` first.
    Tables are compressed with ``codec``, which defaults to the session's compression codec.
    """

    def __init__(self, spark: SparkSession, codec: str | None = None) -> None:
        self._codec = codec
        self._folder = Folder(spark, f"{shared_folder(spark).rstrip('/')}/kitwatch")
        self._drafts: dict[DataFrame, StagingFolder] = {}

    def __enter__(self) -> StagingScope:
        return self

    def __exit__(self, *_) -> None:
        for table in list(self._drafts):
            self.release(table)

    def stage(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        staging_dir = self._folder.draft("step")
        table = _stored(
            rows, f"{staging_dir.qualified}/rows", partition_by, self._codec
        )
        self._drafts[table] = staging_dir
        return table

    def stage_observed(
        self, rows: DataFrame, *metric_exprs: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`stage`, but also collect named aggregate metrics in the same pass."""
        return materialize_with_metrics(self.stage, rows, *metric_exprs)

    def release(self, table: DataFrame) -> None:
        """Delete a staging table early, such as the output of the previous loop iteration."""
        self._drafts.pop(table).discard()

    def keep(self, table: DataFrame) -> DataFrame:
        staging_dir = self._drafts.pop(table)
        if parent_scope := _parent_scope.get():
            parent_scope._drafts[table] = staging_dir
        return table


@contextmanager
def release_staged_on_exit(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that the current thread staged or kept inside the block."""
    with StagingScope(spark) as scope:
        token = _parent_scope.set(scope)
        try:
            yield
        finally:
            _parent_scope.reset(token)


def _stored(
    rows: DataFrame, path: str, partition_by: tuple[str, ...], codec: str | None = None
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path, compression=codec)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return staged_df.select(rows.columns) if partition_by else staged_df


def ensure_scan_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits to use half of them.

    Highly compressed text requires a lot of parsing per split. Large inputs already have enough
    splits and are returned unchanged, avoiding a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast join threshold."""
    return size_bytes <= spark._jconf.autoBroadcastJoinThreshold()


def allocate_write_tasks(spark: SparkSession, sizes: Mapping[T, int]) -> dict[T, int]:
    """Return the task count for each concurrently written table, given its size in bytes.

    The counts aim to use all cores while allocating at most ``TASK_BYTES`` per task.
    """
    bytes_per_task = min(
        TASK_BYTES, sum(sizes.values()) // spark.sparkContext.defaultParallelism + 1
    )
    return {table: size // bytes_per_task + 1 for table, size in sizes.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Exceptions are raised only after all actions have finished, so none is left running.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
