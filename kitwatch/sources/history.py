"""Snapshots partitioned by run date, so a rerun overwrites only its own partition."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import groupby
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from kitwatch.schemas import DATE
from kitwatch.sources.store import Folder
from kitwatch.sources.swaps import resolve_read_path, list_table_names
from kitwatch.sources.tables import empty_table, create_reader, write_table

_DATE_COLUMN = "snapshot_date"


@dataclass(frozen=True)
class SnapshotHistory:
    """The dated snapshots of one table. A snapshot is visible only after its write completes.

    Omit ``schema`` for a Parquet table whose columns depend on the data.
    """

    spark: SparkSession
    root: str
    schema: StructType | None = None
    file_format: str = "parquet"

    def path(self, day: date) -> str:
        return f"{self.root}/{_DATE_COLUMN}={day}"

    def stored_path(self, day: date) -> str:
        """Return a snapshot's readable path, even if a rerun was interrupted while replacing it."""
        return resolve_read_path(self.spark, self.path(day))

    def publish(self, df: DataFrame, day: date) -> None:
        """Write ``df`` as the snapshot for ``day``, even if it is empty."""
        if self.schema is not None:
            df = df.select(self.schema.names)
        write_table(df, self.path(day), self.file_format)

    def dates(self) -> list[date]:
        """Return the dates of all completed snapshots in ascending order."""
        days = (
            date.fromisoformat(name.partition("=")[2])
            for name in list_table_names(self.spark, self.root)
            if name.startswith(f"{_DATE_COLUMN}=")
        )
        return [
            day
            for day in days
            if Folder(self.spark, self.stored_path(day)).has("_SUCCESS")
        ]

    def read(self, day: date) -> DataFrame:
        return self._load([day]).drop(_DATE_COLUMN)

    def read_latest(self, up_to: date = date.max) -> DataFrame:
        """Read the latest snapshot on or before ``up_to``, or an empty DataFrame if none exists."""
        return self._load([day for day in self.dates() if day <= up_to][-1:]).drop(
            _DATE_COLUMN
        )

    def read_all(self) -> DataFrame:
        """Read all snapshots, including the ``snapshot_date`` partition column."""
        return self._load(self.dates())

    def _load(self, days: list[date]) -> DataFrame:
        full_schema = StructType(
            [*(self.schema or []), StructField(_DATE_COLUMN, DATE)]
        )
        if not days:
            return empty_table(self.spark, full_schema)
        reader = create_reader(self.spark, self.file_format)
        reader = (
            reader.schema(full_schema)
            if self.schema
            else reader.option("mergeSchema", "true")
        )
        path_groups = groupby(sorted(map(self.stored_path, days)), dirname)
        dfs = [
            reader.option("basePath", base_path).load(list(paths))
            for base_path, paths in path_groups
        ]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
