"""Read dated CSV snapshots of daily summaries from a table, a folder or the published layout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from kitwatch.operators import exports
from kitwatch.schemas import SNAPSHOT_ROWS
from kitwatch.sources.field_snapshots import read_fields
from kitwatch.sources.history import SnapshotHistory
from kitwatch.sources.store import Folder
from kitwatch.sources.tables import empty_table, infer_format, read_table

_PUBLISHED_HEADERS = {
    "token": exports.TOKEN_FIELD,
    "calendar_date": exports.DATE_FIELD,
    "start_epoch": exports.START_FIELD,
    "steps": exports.STEPS_FIELD,
    "samples": exports.SAMPLES_FIELD,
    **{name: name for name in exports.LINEAGE_COLUMNS},
}


@dataclass(frozen=True)
class SnapshotTable:
    """A single table holding the rows of all snapshots, each tagged with its ``snapshot_path``."""

    rows: DataFrame

    def paths(self) -> DataFrame:
        return self.rows.select("snapshot_path").distinct()

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the given snapshots, or all by default. The filter is pushed down to the scan."""
        return (
            self.rows
            if paths is None
            else self.rows.filter(col("snapshot_path").isin(*paths))
        )


@dataclass(frozen=True)
class SnapshotFolder:
    """One semicolon CSV file per snapshot, such as ``dailies_2026-01-30.csv``.

    Fields come and go over time, so each file is read by its own header. A summary takes one line,
    which lets many tasks share a large file.
    """

    spark: SparkSession
    folder: str

    def paths(self) -> DataFrame:
        names = lit(self._names()).cast("array<string>")
        return self.spark.range(1).select(explode(names).alias("snapshot_path"))

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the given snapshots, or all by default. Other files are not opened."""
        dfs = [
            self._read_file(name)
            for name in (self._names() if paths is None else paths)
        ]
        return reduce(
            DataFrame.unionByName, dfs or [empty_table(self.spark, SNAPSHOT_ROWS)]
        )

    def _names(self) -> list[str]:
        names = Folder(self.spark, self.folder).names()
        return [name for name in names if infer_format(name) == "csv"]

    def _read_file(self, name: str) -> DataFrame:
        defaults = {**dict.fromkeys(SNAPSHOT_ROWS.names), "snapshot_path": name}
        path = f"{self.folder}/{name}"
        return read_table(
            self.spark, path, SNAPSHOT_ROWS, defaults=defaults, multiLine="false"
        )


@dataclass(frozen=True)
class PublishedSnapshots(SnapshotFolder):
    """CSV snapshots of one export type published by the consolidation job, one folder per run date.

    Each snapshot is named ``TYPE_DATE`` and has its own header with one column per field.
    """

    def name_of(self, snapshot_date: date) -> str:
        return f"{self.folder.rstrip('/').rpartition('/')[2]}_{snapshot_date}"

    def dates(self) -> list[date]:
        return SnapshotHistory(self.spark, self.folder).dates()

    def _names(self) -> list[str]:
        return [self.name_of(snapshot_date) for snapshot_date in self.dates()]

    def _read_file(self, name: str) -> DataFrame:
        snapshot_date = date.fromisoformat(name.rpartition("_")[2])
        path = SnapshotHistory(self.spark, self.folder).stored_path(snapshot_date)
        df = read_fields(self.spark, path, _PUBLISHED_HEADERS)
        return df.select(lit(name).alias("snapshot_path"), "*")


def open_snapshot_folder(spark: SparkSession, folder: str) -> SnapshotFolder:
    """Detect the folder's layout (published or flat files) and return the matching reader."""
    published = PublishedSnapshots(spark, folder)
    return published if published.dates() else SnapshotFolder(spark, folder)
