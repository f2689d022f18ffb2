"""Incrementally updated, merge-on-read Parquet tables.

Each update writes one *delta*, a plain Parquet table partitioned by calendar period, and then
commits it to a small manifest. Existing partitions are not rewritten, so the cost of an update is
proportional to its size, and an interrupted run leaves the previous version readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, trunc
from pyspark.sql.types import StructType

from kitwatch.sources.store import Folder
from kitwatch.sources.tables import empty_table

# Compact this many deltas of one generation into a single delta of the next, to keep reads fast.
DELTAS_PER_FOLD = 16


class PendingDelta(NamedTuple):
    """A delta that is written but not yet committed, and the period partitions it contains."""

    name: str
    rows: DataFrame
    periods: list[str]


class IncrementalTable:
    """A single-writer table, partitioned by period on the optional date or timestamp column ``by``.

    ``fold`` merges rows from multiple deltas into one row per key; each delta must already be
    unique by key. An update may include an increment number, such as a streaming batch ID.
    Increments that were already applied are skipped, so non-idempotent updates are safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        by: str | None = None,
        period: str = "month",
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema
        self._period, self._fold = period, fold
        self._day = (col(by) if by else lit(None)).cast("date")
        self._manifests = Folder(spark, f"{root}/manifests")
        versions = (name.removesuffix(".json") for name in self._manifests.names())
        self._version = max(
            (int(version) for version in versions if version.isdigit()), default=0
        )

    def read(
        self, since: str | None = None, without: Collection[str] = ()
    ) -> DataFrame:
        """Read the current rows, optionally from the period containing ``since`` (``yyyy-MM-dd``) on.

        Columns in ``without`` are neither read nor shuffled, so ``fold`` must not depend on them.
        """
        start_period = self._label(lit(since).cast("date")) if since else ""
        return self._folded(
            self._manifest()["deltas"], col("period") >= start_period, without
        )

    def read_unfolded(self, periods: Collection[str]) -> DataFrame:
        """Read the unmerged delta rows for ``periods``, each identified by its start date."""
        return self._load(self._manifest()["deltas"], col("period").isin(list(periods)))

    def touched_dates(self) -> Column:
        """Return an aggregate that collects another DataFrame's distinct (date, period) pairs."""
        return collect_set(struct(self._day, self._label(self._day)))

    def read_dates_of(self, source: DataFrame | Collection[Row]) -> DataFrame:
        """Like :meth:`read_unfolded`, but restricted to the dates present in ``source``.

        Pass a precomputed :meth:`touched_dates` result instead of a DataFrame to avoid a scan.
        """
        if isinstance(source, DataFrame):
            source = (
                source.select(self._day, self._label(self._day)).distinct().collect()
            )
        period_by_date = dict(source)
        date_filter = (
            self._day.isin(list(filter(None, period_by_date))) | self._day.isNull()
        )
        return self.read_unfolded(set(period_by_date.values())).filter(date_filter)

    def folders_in_use(self) -> list[str]:
        """Return the current version's data directories. A retention job may delete all others."""
        return [f"{self._root}/data/{name}" for name in self._manifest()["deltas"]]

    def append(self, df: DataFrame, increment: int | None = None) -> None:
        if not self._has_applied(increment):
            self.publish(self.draft(df), increment)

    def draft(self, df: DataFrame) -> PendingDelta:
        """Materialize ``df`` once as an uncommitted delta and record the periods it covers."""
        name = f"delta={uuid.uuid4().hex}"
        period_df = df.select(
            *self._schema.names, self._label(self._day).alias("period")
        )
        # Rebalance to write few files per period, and sort so date filters can skip most row groups.
        sorted_df = period_df.hint("rebalance", "period").sortWithinPartitions(
            "period", self._day
        )
        sorted_df.write.partitionBy("period").parquet(f"{self._root}/data/{name}")
        entries = Folder(self._spark, f"{self._root}/data/{name}").names()
        periods = [
            entry.partition("=")[2] for entry in entries if entry.startswith("period=")
        ]
        return PendingDelta(name, self._load([name] if periods else []), periods)

    def publish(
        self, delta: PendingDelta, increment: int | None = None, replace: bool = False
    ) -> None:
        """Commit a pending delta, overwriting the whole table if ``replace`` is set."""
        if self._has_applied(increment):
            return
        manifest = self._manifest()
        deltas, generation = {} if replace else manifest["deltas"], 0
        while delta.periods:
            deltas[delta.name] = generation
            same_generation = [name for name in deltas if deltas[name] == generation]
            if len(same_generation) < DELTAS_PER_FOLD:
                break
            deltas = {
                name: deltas[name] for name in deltas if name not in same_generation
            }
            delta, generation = (
                self.draft(self._folded(same_generation)),
                generation + 1,
            )
        manifest |= {"deltas": deltas} | (
            {} if increment is None else {"increment": increment}
        )
        self._manifests.create_text(f"{self._version + 1}.json", json.dumps(manifest))

    def _has_applied(self, increment: int | None) -> bool:
        return increment is not None and increment <= self._manifest()["increment"]

    def _label(self, day: Column) -> Column:
        period_start = day if self._period == "day" else trunc(day, self._period)
        return coalesce(period_start.cast("string"), lit("undated"))

    def _folded(
        self,
        deltas: Collection[str],
        where: Column | str = "true",
        without: Collection[str] = (),
    ) -> DataFrame:
        df = self._load(deltas, where).drop(*without)
        return (
            self._fold(df).select(df.columns) if self._fold and len(deltas) > 1 else df
        )

    def _load(self, deltas: Collection[str], where: Column | str = "true") -> DataFrame:
        if not deltas:
            return empty_table(self._spark, self._schema)
        full_schema = (
            StructType(list(self._schema))
            .add("delta", "string")
            .add("period", "string")
        )
        reader = self._spark.read.schema(full_schema).option(
            "basePath", f"{self._root}/data"
        )
        df = reader.parquet(*(f"{self._root}/data/{name}" for name in deltas))
        return df.filter(where).select(self._schema.names)

    def _manifest(self) -> dict:
        """Load the latest manifest, checking for newer versions committed by another process."""
        while self._manifests.has(f"{self._version + 1}.json"):
            self._version += 1
        if not self._version:
            return {"period": self._period, "increment": -1, "deltas": {}}
        manifest = json.loads(self._manifests.read_text(f"{self._version}.json"))
        if manifest["period"] != self._period:
            raise ValueError(
                f"{self._root} is split by {manifest['period']}, not {self._period}"
            )
        return manifest
