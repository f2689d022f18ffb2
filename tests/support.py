"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, time
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitwatch.schemas import INPUT_TABLES, TEXT, build_schema

ZONE = "Europe/Amsterdam"


def create_arrow_table(schema: StructType, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns omitted from a dict are null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, records: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_study(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def max_intermediate_rows(df: DataFrame) -> int:
    """Run a query and return the largest output row count of any aggregate or shuffle in its plan."""

    def iter_row_counts(node) -> Iterable[int]:
        name = node.nodeName()
        if name.endswith("Aggregate") or name == "Exchange":
            metric = "shuffleRecordsWritten" if name == "Exchange" else "numOutputRows"
            yield node.metrics().apply(metric).value()
        if name.endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    df.collect()
    return max(iter_row_counts(df._jdf.queryExecution().executedPlan().executedPlan()))


def apply(spark: SparkSession, column_fn, values: Iterable, kind=TEXT) -> list:
    """Apply a column function to each value and return the results."""
    df = create_df(spark, build_schema(value=kind), [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def open_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each of the study's input tables."""
    connection = duckdb.connect(config={"threads": 2})
    for name in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def normalize_rows(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with columns sorted by name and floats rounded to 9 decimals."""
    columns = [table[name].to_pylist() for name in sorted(table.column_names)]
    return Counter(
        tuple(round(cell, 9) if isinstance(cell, float) else cell for cell in row)
        for row in zip(*columns)
    )


def read_csv_rows(folder: str | Path) -> list[list[str]]:
    """Read the header and rows from a directory of CSV part files, in order and without Spark."""
    lines = []
    for part_file in sorted(Path(folder).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as stream:
            header, *body = csv.reader(stream, delimiter=";")
        lines = (lines or [header]) + body
    return lines


def midnight_epoch(day: date) -> int:
    return int(datetime.combine(day, time(), ZoneInfo(ZONE)).timestamp())


def to_local_datetime(epoch: int) -> datetime:
    return datetime.fromtimestamp(epoch, ZoneInfo(ZONE)).replace(tzinfo=None, fold=0)


# All participants, device IDs and tokens produced by these helpers are synthetic.


def imei(number: int) -> str:
    return f"{number:015d}"


def enrolment_row(
    participant_id: str | None, batch_name: str = "january", **columns: str | None
) -> dict:
    email = f"p{participant_id}@example.org"
    overrides = {"participant_id": participant_id, "batch_name": batch_name, **columns}
    return {"participates": "Ja", "email": email, **overrides}


def listing_row(
    device: int, day: date, name="", root="AIR", size=64, stored_at=None
) -> tuple:
    path = f"sensors/{root} UNITS/{day:%Y/%m/%d}/{name}_{imei(device)}.txt"
    return path, size, stored_at or datetime.combine(day, time(12))


def daily_record(
    token: str | None, day: date, samples: object, **fields: object
) -> dict:
    return {
        "userAccessToken": token,
        "calendarDate": str(day),
        "startTimeInSeconds": midnight_epoch(day),
        "timeOffsetHeartRateSamples": samples,
        **fields,
    }


def export_row(
    day: date, body: list | str | None, name="dailies", folder="inbox"
) -> tuple:
    text = json.dumps(body) if isinstance(body, list) else body
    return f"{folder}/{day}/{name}.json", datetime.combine(day, time(5)), text


def summary(
    token: str | None, day: date, samples: object, **columns: str | None
) -> dict:
    return {
        "snapshot_path": "archive/dailies_2026-01-30.csv",
        "token": token,
        "calendar_date": str(day),
        "start_epoch": str(midnight_epoch(day)),
        "samples": None if samples is None else str(samples),
        **columns,
    }


def january(day: int) -> date:
    return date(2026, 1, day)
