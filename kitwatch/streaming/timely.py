"""File counts per device and day over an unbounded stream, using bounded state."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    datediff,
    expr,
    timestamp_seconds,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from kitwatch.functions.times import DAY
from kitwatch.operators.inventory import DEVICE_DAY_KEY, FILE_KEY, uploads
from kitwatch.runtime import StagingScope, run_concurrently
from kitwatch.schemas import DATE, LONG, TEXT, WALL_TIME, build_schema
from kitwatch.streaming.job import StreamJob
from kitwatch.study import Study

DEVICE_DAY_COUNTS = build_schema(
    family=TEXT, imei=TEXT, file_date=DATE, files=LONG, rows_set_aside=LONG
)
EXCLUDED_FILES = build_schema(
    file_path=TEXT,
    family=TEXT,
    imei=TEXT,
    file_date=DATE,
    size_bytes=LONG,
    stored_at=WALL_TIME,
)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class TimelyDeviceDays(StreamJob):
    """Maintains counts of the files that arrive within ``lateness_days`` of their file date.

    Rows that arrive later, or before their file date, are written to ``set_aside``. Only on-time
    rows advance the watermark, so an incorrect folder date can't close a day early. Spark evicts a
    day's paths from state once the watermark passes it. The stream must be ordered by
    ``stored_at``: if the watermark drops on-time rows, the job fails once, before processing the
    next micro-batch.

    The paths of open days are stored off-heap in RocksDB. ``state_partitions`` is fixed on the
    first start and defaults to the number of cores in the cluster.
    """

    name = "timely_device_days"
    reads = "device_listing"
    in_order = True

    def __init__(
        self, study: Study, lateness_days: int = 3, state_partitions: int | None = None
    ) -> None:
        if lateness_days < 0:
            raise ValueError("lateness_days can't be negative")
        super().__init__(study)
        self._counts = self.table(
            "counts", DEVICE_DAY_COUNTS, by="file_date", fold=_merge_counts
        )
        self.set_aside = self.table("set_aside", EXCLUDED_FILES, by="stored_at")
        self._lateness_days = lateness_days
        self._state_partitions = (
            state_partitions or self.spark.sparkContext.defaultParallelism
        )
        self._query: StreamingQuery | None = None

    def result(self) -> DataFrame:
        return self._counts.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        days_late = datediff(col("stored_at").cast("date"), "file_date")
        uploads_df = (
            uploads(stream_df, self.settings)
            .filter("file_date IS NOT NULL")
            .withColumn("timely", days_late.between(0, self._lateness_days))
        )
        # Unlike dropDuplicates, an aggregation deduplicates paths before the shuffle. The current
        # timestamp only identifies the micro-batch; Spark reuses the same value on a retry.
        new_files_df = (
            uploads_df.filter("timely")
            .withColumn(
                "day", timestamp_seconds(unix_date("file_date").cast("bigint") * DAY)
            )
            .withWatermark("day", f"{self._lateness_days + 1} days")
            .withColumn("batch_time", current_timestamp())
            .groupBy("day", *FILE_KEY)
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
            .filter("is_new")
            .selectExpr(*DEVICE_DAY_KEY, "true AS timely")
        )
        return uploads_df.filter("NOT timely").unionByName(
            new_files_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, increment: int) -> None:
        self._refuse_losses()
        with StagingScope(self.spark) as staging:
            batch_df = staging.stage(batch_df)
            # Spark also runs empty micro-batches just to evict expired state.
            if batch_df.isEmpty():
                return
            deltas_df = batch_df.groupBy(*DEVICE_DAY_KEY).agg(
                expr("count_if(timely) AS files"),
                expr("count_if(NOT timely) AS rows_set_aside"),
            )
            run_concurrently(
                self.spark,
                lambda: self._counts.append(deltas_df, increment),
                lambda: self.set_aside.append(batch_df.filter("NOT timely"), increment),
            )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # A query copies the session config on start, so the config can be restored immediately.
        conf = stream_df.sparkSession.conf
        overrides = {
            "spark.sql.shuffle.partitions": self._state_partitions,
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        }
        with ExitStack() as stack:
            for key, value in overrides.items():
                stack.callback(conf.set, key, conf.get(key))
                conf.set(key, value)
            self._query = None
            self._query = super().start(stream_df, every)
        return self._query

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        self._refuse_losses()

    def _refuse_losses(self) -> None:
        """Raise if the watermark dropped any rows.

        Called for every micro-batch, since Spark only retains recent progress updates.
        """
        recent_progress = self._query.recentProgress if self._query else []
        state_operators = (
            op for progress in recent_progress for op in progress.stateOperators
        )
        if any(op.numRowsDroppedByWatermark for op in state_operators):
            raise RuntimeError(
                "files went uncounted because the stream isn't in stored_at order"
            )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*DEVICE_DAY_KEY).agg(
        expr("sum(files) AS files"), expr("sum(rows_set_aside) AS rows_set_aside")
    )
