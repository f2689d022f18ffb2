"""Output paths under a common root, shared by the jobs that write and read them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from kitwatch import schemas
from kitwatch.sources.history import SnapshotHistory


@dataclass(frozen=True)
class Outputs:
    """The output directory layout. Staff-facing tables are CSV; all others are Parquet."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def daily_snapshots(self, daily_type: str) -> SnapshotHistory:
        return SnapshotHistory(
            self.spark, self.path(f"summaries/{daily_type}"), schemas.DAILY_SUMMARIES
        )

    def daily_csv_snapshots(self, daily_type: str) -> SnapshotHistory:
        path = self.path(f"summaries_csv/{daily_type}")
        return SnapshotHistory(self.spark, path, schemas.DAILY_SUMMARIES, "csv")

    def export_snapshots(self, export_type: str) -> SnapshotHistory:
        return SnapshotHistory(self.spark, self.path(f"exports/{export_type}"))

    def typed_snapshots(self, export_type: str) -> SnapshotHistory:
        return SnapshotHistory(self.spark, self.path(f"exports_typed/{export_type}"))

    def export_csv_snapshots(self, export_type: str) -> SnapshotHistory:
        return SnapshotHistory(
            self.spark, self.path(f"exports_csv/{export_type}"), file_format="csv"
        )

    @property
    def daily_measures(self) -> SnapshotHistory:
        return SnapshotHistory(
            self.spark, self.path("daily_measures"), schemas.DAILY_MEASURES
        )

    @property
    def rejected_readings(self) -> SnapshotHistory:
        return SnapshotHistory(
            self.spark, self.path("quarantine/readings"), schemas.REJECTED_READINGS
        )

    def rejected_files(self, selection: str) -> SnapshotHistory:
        path = self.path(f"quarantine/files/{selection}")
        return SnapshotHistory(self.spark, path, schemas.REJECTED_FILES)

    @property
    def rejected_summaries(self) -> SnapshotHistory:
        return SnapshotHistory(
            self.spark, self.path("quarantine/summaries"), schemas.REJECTED_SUMMARIES
        )

    @property
    def wearable_overview(self) -> SnapshotHistory:
        return SnapshotHistory(
            self.spark, self.path("wearable_overview"), schemas.WEARABLE_OVERVIEW, "csv"
        )

    @property
    def hourly_coverage(self) -> SnapshotHistory:
        return SnapshotHistory(
            self.spark, self.path("hourly_coverage"), schemas.HOURLY_COVERAGE, "csv"
        )

    @property
    def hourly_handoff(self) -> str:
        return self.path("handoff/hourly_coverage")

    @property
    def rosters(self) -> str:
        return self.path("rosters")

    @property
    def reports(self) -> str:
        return self.path("reports")

    @property
    def file_counts(self) -> str:
        return self.path("file_counts")

    @property
    def device_sketches(self) -> str:
        return self.path("device_sketches")
