"""Read and write tables as Parquet or as the semicolon-delimited CSV used by study administrators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from kitwatch.functions.text import parse_signed_integer
from kitwatch.schemas import TEXT, build_schema
from kitwatch.sources.store import Folder
from kitwatch.sources.swaps import resolve_read_path, replace_table

# Quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {"csv": {**_CSV_DIALECT, "multiLine": "true", "enforceSchema": "false"}}
_WRITE_OPTIONS = {"csv": {**_CSV_DIALECT, "emptyValue": ""}}
# Readers rely on the _SUCCESS marker to detect a complete table, but some clusters disable it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Maps the headers used by the study administration and the wearable service to canonical
# column names.
HEADER_ALIASES = {
    "Studienummer": "participant_id",
    "Deelname": "participates",
    "Naam": "name",
    "Email": "email",
    "pakket verstuurd": "sent_at",
    "pakket retour": "returned_at",
    "IMEI statisch": "static_imei",
    "Short code statisch": "static_code",
    "short_code_statisch": "static_code",
    "IMEI dynamisch": "dynamic_imei",
    "Short code dynamisch": "dynamic_code",
    "short_code_dynamisch": "dynamic_code",
    "GPS": "gps_barcode",
    "QR CODE": "gps_code",
    "IMEI": "gps_imei",
    "GPS IMEI": "gps_imei",
    "random_nr": "link_id",
    "AID": "participant_id",
    "access token": "token",
    "garmin_access_token": "token",
    "userAccessToken": "token",
    "calendarDate": "calendar_date",
    "startTimeInSeconds": "start_epoch",
    "timeOffsetHeartRateSamples": "samples",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def infer_format(path: str) -> str | None:
    """Infer the file format from the path's extension, or return None if it is not recognized."""
    extension = path.rstrip("/").rpartition(".")[2].lower()
    return extension if extension in ("parquet", "csv", "json", "orc") else None


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    return spark.read.format(file_format).options(**_READ_OPTIONS.get(file_format, {}))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str | None = None,
    *,
    defaults: Mapping[str, object] | None = None,
    **options: str,
) -> DataFrame:
    """Read an external table and conform it to the columns and types of ``schema``.

    Columns are matched by name or through ``HEADER_ALIASES``. CSV (semicolon- or comma-delimited)
    is read as strings without type inference, so IDs keep their leading zeros. A missing column is
    filled from ``defaults``; if it has no default, ``MissingColumnsError`` is raised.
    """
    file_format = file_format or infer_format(path) or "parquet"
    path = resolve_read_path(spark, path)
    reader = create_reader(spark, file_format).options(**options)
    df = reader.load(path)
    if file_format == "csv":
        if len(df.columns) == 1 and "," in df.columns[0]:
            df = reader.option("sep", ",").load(path)
        df = reader.schema(build_schema(**dict.fromkeys(df.columns, TEXT))).load(path)
    renames = {
        header: name
        for header, name in HEADER_ALIASES.items()
        if header in df.columns and name not in df.columns
    }
    return conform_to_schema(
        df.withColumnsRenamed(renames) if renames else df, schema, defaults, path
    )


def conform_to_schema(
    rows: DataFrame,
    schema: StructType,
    defaults: Mapping[str, object] | None = None,
    source_name: str = "the table",
) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Values that fail to cast become null."""
    if rows.schema == schema:
        return rows
    default_columns = {
        name: lit(value)
        for name, value in (defaults or {}).items()
        if name not in rows.columns
    }
    rows = rows.withColumns(default_columns)
    require_columns(rows, schema.names, source_name)
    source_schema = rows.schema
    return rows.select(
        [
            _cast_column(f.name, source_schema[f.name].dataType, f.dataType)
            for f in schema
        ]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def require_columns(rows: DataFrame, names: Iterable[str], source_name: str) -> None:
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(rows.columns)}"
        )


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    value = col(name)
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        value = parse_signed_integer(value)
    return value.try_cast(target_type).alias(name)


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize nested columns, which CSV does not support, as JSON strings."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    json_columns = {
        f.name: to_json(f.name)
        for f in rows.schema
        if isinstance(f.dataType, nested_types)
    }
    return rows.withColumns(json_columns) if json_columns else rows


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    replace: bool = True,
    notes: Mapping[str, str] | None = None,
) -> None:
    """Write a table, replacing any previous version. An empty table keeps its columns.

    The output is staged and swapped in once complete, so an interrupted write leaves the previous
    version readable. ``notes`` are small sidecar files published together with the table. If
    ``replace`` is false, the write fails when the path already exists.
    """
    spark = rows.sparkSession
    writer = _create_writer(rows, file_format)
    if not replace:
        writer.save(path, mode="error")
        return
    with replace_table(spark, path) as staging_path:
        writer.save(staging_path)
        for file_name, text in (notes or {}).items():
            Folder(spark, staging_path).create_text(file_name, text)


def write_partitions(
    rows: DataFrame, root: str, column: str, file_format: str = "parquet"
) -> None:
    """Write ``rows`` partitioned by ``column``, overwriting only the partitions it contains."""
    writer = _create_writer(rows, file_format).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(column).save(root, mode="overwrite")


def _create_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    if file_format == "csv":
        rows = serialize_nested_columns(rows)
    options = {**_WRITE_OPTIONS.get(file_format, {}), **_SUCCESS_MARKER_OPTIONS}
    return rows.write.format(file_format).options(**options)
