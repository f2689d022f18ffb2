"""Read and write CSV snapshots whose headers preserve the original field names exactly."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from kitwatch.schemas import TEXT, build_schema
from kitwatch.sources.tables import create_reader, write_table

_MAX_CSV_COLUMNS = 1_000_000


def write_with_headers(df: DataFrame, headers: Sequence[str], path: str) -> None:
    """Write ``df`` as CSV with the given headers, which may differ only by case.

    Spark allows this only in a case-sensitive session, so the write uses a separate session.
    """
    view_name = f"rows_{uuid.uuid4().hex}"
    session = df.sparkSession.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    database = session.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view_name)
    try:
        write_table(
            session.table(f"{database}.{view_name}").toDF(*headers), path, "csv"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def read_cells(
    spark: SparkSession, path: str, num_columns: int | None = None
) -> tuple[list[str], DataFrame]:
    """Return a CSV table's exact headers and its rows as string columns ``cell_0``, ``cell_1``, etc.

    Pass ``num_columns`` to avoid an extra read to infer the column count.
    """
    # Set lineSep explicitly: auto-detection would treat a carriage return in a header as the
    # line separator for the whole file.
    options = {"lineSep": "\n", "enforceSchema": True, "header": False}
    reader = create_reader(spark, "csv").options(**options, maxColumns=_MAX_CSV_COLUMNS)
    num_columns = num_columns or len(reader.load(path).columns)
    schema = build_schema(**{f"cell_{index}": TEXT for index in range(num_columns)})
    reader = reader.schema(schema).option("maxColumns", num_columns + 1)
    headers = reader.load(path).first() or []
    return [header or "" for header in headers], reader.option("header", True).load(
        path
    )


def read_fields(spark: SparkSession, path: str, fields: Mapping[str, str]) -> DataFrame:
    """Read string columns using ``fields``, a mapping of output column name to CSV header.

    A column is null if its header is missing.
    """
    headers, df = read_cells(spark, path)
    column_by_header = dict(zip(headers, df.columns))
    return df.selectExpr(
        *(
            f"{column_by_header.get(header, 'string(NULL)')} AS {name}"
            for name, header in fields.items()
        )
    )
