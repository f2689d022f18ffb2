"""Streaming jobs over the device listing that count every file, regardless of lateness."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, greatest, lit, when

from kitwatch.operators.frames import join_with_hash_key
from kitwatch.operators.inventory import DEVICE_DAY_KEY, device_inventory, uploads
from kitwatch.operators.loans import join_covering_loans
from kitwatch.runtime import StagingScope, materialize
from kitwatch.schemas import (
    DATE,
    DEVICE_KEY,
    KIT_KEY,
    LOAN_KEY,
    LONG,
    TEXT,
    WALL_TIME,
    build_schema,
)
from kitwatch.streaming.job import StreamJob
from kitwatch.study import Study

SEEN_FILES = build_schema(
    file_path=TEXT, family=TEXT, imei=TEXT, file_date=DATE, first_stored_at=WALL_TIME
)
KIT_DAYS = build_schema(
    **dict.fromkeys(KIT_KEY, TEXT),
    file_date=DATE,
    dynamic_at=WALL_TIME,
    gps_at=WALL_TIME,
    ready_at=WALL_TIME,
)


class DeviceDayCounts(StreamJob):
    """Maintains the distinct file count and earliest arrival time per device and day."""

    name = "device_day_counts"
    reads = "device_listing"
    owner: tuple[str, ...] = DEVICE_KEY

    def __init__(self, study: Study) -> None:
        super().__init__(study)
        schema = build_schema(
            **dict.fromkeys(self.owner, TEXT),
            file_date=DATE,
            files=LONG,
            first_stored_at=WALL_TIME,
        )
        self._counts = self.table(
            "counts", schema, "file_date", partial(_merge_counts, self.owner)
        )
        self.seen_files = self.table("seen_files", SEEN_FILES, by="file_date")

    def result(self) -> DataFrame:
        return self._counts.read()

    def apply(self, batch_df: DataFrame, increment: int) -> None:
        files_df = device_inventory(batch_df, self.settings).filter(
            "file_date IS NOT NULL"
        )
        with StagingScope(self.spark) as staging:
            incoming_df, metrics = staging.stage_observed(
                files_df.select(SEEN_FILES.names),
                self.seen_files.touched_dates().alias("dates"),
                expr("string(min(first_stored_at)) AS earliest"),
            )
            # Use a sort-merge join: paths compress so well that Spark would broadcast far too many.
            seen_df = self.seen_files.read_dates_of(metrics["dates"]).hint("merge")
            new_files = self.seen_files.draft(
                join_with_hash_key(incoming_df, seen_df, ["file_path"], "left_anti")
            )
            weighted_df = new_files.rows.withColumn("files", lit(1))
            if self._known_paths_matter(metrics["dates"], metrics["earliest"]):
                weighted_df = weighted_df.unionByName(
                    incoming_df.withColumn("files", lit(0))
                )
            deltas_df = self._per_owner(_merge_counts(DEVICE_KEY, weighted_df))
            self._counts.append(deltas_df, increment)
        # Commit paths last, so that a retry identifies the same new paths as the first attempt.
        self.seen_files.publish(new_files, increment)

    def _known_paths_matter(
        self, dates: Sequence[Row], min_stored_at: str | None
    ) -> bool:
        """Return whether previously seen paths could change the stored results.

        A seen path doesn't increase the file count, but it may lower ``first_stored_at``. Days
        whose first file arrived at or before the micro-batch's ``min_stored_at`` are unaffected.
        """
        is_unaffected = col("first_stored_at") <= lit(min_stored_at).cast(WALL_TIME)
        return (
            self._counts.read_dates_of(dates)
            .filter(~is_unaffected.eqNullSafe(True))
            .count()
            > 0
        )

    def _per_owner(self, device_days_df: DataFrame) -> DataFrame:
        return device_days_df


class LoanDayCounts(DeviceDayCounts):
    """Maintains the same aggregates per loan and day, using the loans known when a file arrives."""

    name = "loan_day_counts"
    owner = LOAN_KEY

    def __init__(self, study: Study) -> None:
        super().__init__(study)
        self._loans = materialize(study.loans)

    def _known_paths_matter(
        self, dates: Sequence[Row], min_stored_at: str | None
    ) -> bool:
        """Always return True, since a loan may have been registered after its path was first seen."""
        return True

    def _per_owner(self, device_days_df: DataFrame) -> DataFrame:
        return join_covering_loans(device_days_df, self._loans, self.settings.run_date)


def _merge_counts(owner: Sequence[str], counts: DataFrame) -> DataFrame:
    return counts.groupBy(*owner, "file_date").agg(
        expr("sum(files) AS files"), expr("min(first_stored_at) AS first_stored_at")
    )


class PairedDays(StreamJob):
    """Marks a kit's day as ready once both its portable sensor and its tracker have uploaded a file.

    Expects the union of the streams of both directory trees. An incomplete day is stored as a row
    with a null ``ready_at``, so the uploads can be any time apart without growing join state.
    """

    name = "paired_days"
    reads = "device_listing"

    def __init__(self, study: Study) -> None:
        super().__init__(study)
        self._days = self.table(
            "kit_days", KIT_DAYS, by="file_date", fold=_merge_kit_days
        )
        self._loans = materialize(
            study.loans.filter("sensor_type IN ('dynamic', 'gps')")
        )

    def result(self) -> DataFrame:
        return self._days.read().filter("ready_at IS NOT NULL")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return uploads(stream_df, self.settings).filter("file_date IS NOT NULL")

    def apply(self, batch_df: DataFrame, increment: int) -> None:
        device_days_df = batch_df.groupBy(*DEVICE_DAY_KEY).agg(
            expr("min(stored_at) AS stored_at")
        )
        arrivals_df = join_covering_loans(
            device_days_df, self._loans, self.settings.run_date
        ).selectExpr(
            *KIT_KEY,
            "file_date",
            "if(sensor_type = 'dynamic', stored_at, NULL) AS dynamic_at",
            "if(sensor_type = 'gps', stored_at, NULL) AS gps_at",
        )
        self._days.append(_merge_kit_days(arrivals_df), increment)


def _merge_kit_days(halves: DataFrame) -> DataFrame:
    is_ready = expr("dynamic_at IS NOT NULL AND gps_at IS NOT NULL")
    return (
        halves.groupBy(*KIT_KEY, "file_date")
        .agg(expr("min(dynamic_at) AS dynamic_at"), expr("min(gps_at) AS gps_at"))
        .withColumn("ready_at", when(is_ready, greatest("dynamic_at", "gps_at")))
    )
