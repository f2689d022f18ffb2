"""Locate a study's input tables and load them with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kitwatch.schemas import HOURLY_COVERAGE, INPUT_TABLES, ROSTER
from kitwatch.settings import Settings
from kitwatch.sources.store import Folder
from kitwatch.sources.tables import (
    conform_to_schema,
    empty_table,
    infer_format,
    read_table,
)
from kitwatch.sources.text_snapshots import open_snapshot_folder
from kitwatch.sources.trees import list_tree, read_tree

SCHEMAS = {**INPUT_TABLES, "roster": ROSTER, "hourly_coverage": HOURLY_COVERAGE}

# The hand-off table has no free text, so each row is one line and its CSV files are splittable.
_TABLE_READ_OPTIONS = {"hourly_coverage": {"multiLine": "false"}}

_SENSOR_TREES = ("device_listing", "endurance_listing")
_RAW_CAPABLE_TABLES = (*_SENSOR_TREES, "export_files", "snapshot_rows")


class Inputs:
    """The input tables of one run, each loaded at most once.

    A table not in ``given_tables`` is read from its path in ``settings.locations``, falling back
    to ``<name>.parquet``, ``<name>.csv`` or ``<name>`` in ``folder``. If the path has no format
    extension, the listings, ``export_files`` and ``snapshot_rows`` are read as directories of raw
    files, ``roster`` as CSV, and all other tables as Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        settings: Settings,
        given_tables: Mapping[str, DataFrame],
    ) -> None:
        self._named = {*given_tables, *settings.locations}
        if unknown := self._named - set(SCHEMAS):
            raise ValueError(f"a study has no table named {', '.join(sorted(unknown))}")
        self._spark = spark
        self._folder = folder
        self._settings = settings
        self._given = given_tables
        self._opened: dict[str, DataFrame] = {}

    def is_given(self, name: str) -> bool:
        """Return whether a table was supplied explicitly, as a DataFrame or a configured path."""
        return name in self._named

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._open(name)
            batch_name = self._settings.batch_name
            if batch_name is not None and "batch_name" in df.columns:
                df = df.filter(col("batch_name") == batch_name)
            self._opened[name] = df
        return self._opened[name]

    def locate(self, name: str) -> str:
        if name in self._settings.locations:
            return self._settings.locations[name]
        if self._folder is not None:
            folder = Folder(self._spark, str(self._folder))
            for candidate in (f"{name}.parquet", f"{name}.csv", name):
                if folder.has(candidate):
                    return f"{self._folder}/{candidate}"
        raise FileNotFoundError(
            f"table {name} was neither given nor found in {self._folder}"
        )

    def raw_folder(self, name: str) -> str | None:
        """Return a table's raw file directory, or None if it isn't built from raw files."""
        if name in self._given or name not in _RAW_CAPABLE_TABLES:
            return None
        path = self.locate(name)
        return None if infer_format(path) else path

    def _open(self, name: str) -> DataFrame:
        spark = self._spark
        settings = self._settings
        schema = SCHEMAS[name]
        defaults: dict[str, object] = {"remark": None}
        if settings.batch_name is not None:
            defaults["batch_name"] = settings.batch_name
        if name in self._given:
            return conform_to_schema(self._given[name], schema, defaults, name)
        if name == "study_batches" and settings.send_date is not None:
            return conform_to_schema(
                spark.range(1), schema, {**defaults, "send_date": settings.send_date}
            )
        if folder := self.raw_folder(name):
            return conform_to_schema(self._open_raw(name, folder), schema)
        path = self.locate(name)
        if name != "roster" or infer_format(path):
            return read_table(
                spark,
                path,
                schema,
                defaults=defaults,
                **_TABLE_READ_OPTIONS.get(name, {}),
            )
        if all(
            entry.startswith(("_", "."))
            for entry in Folder(spark, path).require().names()
        ):
            return empty_table(spark, schema)
        return read_table(spark, path, schema, "csv", defaults=defaults)

    def _open_raw(self, name: str, folder: str) -> DataFrame:
        spark, zone = self._spark, self._settings.zone
        if name in _SENSOR_TREES:
            since = self._settings.sensors_since
            return list_tree(spark, folder, zone, dates="folders", since=since)
        if name == "export_files":
            return read_tree(spark, folder, zone)
        return open_snapshot_folder(spark, folder).read()
