"""Select, repair and parse the wearable service's JSON export files.

Records are stored as compact JSON text with fields sorted recursively and number literals
preserved. Records with equal values and lineage have the same ``digest``, so a record sent under a
different file name is not a duplicate.

Each file body is parsed once. The ``parse_`` functions return its records, or a single row with
``rejected`` set; ``filter_accepted`` and ``rejected_files`` separate the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    octet_length,
    sha2,
    size,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from kitwatch.functions import json_records
from kitwatch.functions.json_records import (
    integer_value,
    object_entries,
    render_variant,
    string_value,
)
from kitwatch.functions.paths import base_name, extract_iso_date
from kitwatch.functions.times import parse_iso_date
from kitwatch.operators.frames import with_columns_evaluated_once
from kitwatch.operators.repeats import DEDUP_COLUMNS, with_row_ids, deduplicate
from kitwatch.runtime import Materializer, stage
from kitwatch.schemas import DAILY_SUMMARIES
from kitwatch.settings import Settings

# Paths containing these keywords hold earlier output or one-off copies, not deliveries.
EXCLUDED_PATH_KEYWORDS = ("processed", "extra_export")

# The record fields that the jobs interpret.
TOKEN_FIELD = "userAccessToken"
DATE_FIELD = "calendarDate"
START_FIELD = "startTimeInSeconds"
STEPS_FIELD = "steps"
SAMPLES_FIELD = "timeOffsetHeartRateSamples"

LINEAGE_COLUMNS = ("file_name", "file_date")
# The two JSON text columns that together hold a complete daily summary.
PAYLOAD_COLUMNS = ("samples", "other_fields")


def with_lineage(files: DataFrame) -> DataFrame:
    path = col("file_path")
    return files.withColumns(
        {"file_name": base_name(path), "file_date": extract_iso_date(path)}
    )


def is_excluded() -> Column:
    return col("file_path").rlike("|".join(EXCLUDED_PATH_KEYWORDS))


def is_delivery_since(start_date: date | None) -> Column:
    """Build the file filter common to all selections, in a form that lets a source prune folders.

    Requires the lineage columns.
    """
    predicate = lit(True) if start_date is None else col("file_date") >= start_date
    for keyword in EXCLUDED_PATH_KEYWORDS:
        predicate &= ~col("file_path").contains(keyword)
    return predicate


def is_export_type(export_type: str) -> Column:
    return lower("file_path").contains(export_type)


def with_selection_decision(
    files: DataFrame, export_type: str, start_date: date | None
) -> DataFrame:
    """Add lineage and a ``decision``: ``selected``, or the first reason to skip the file."""
    decision = (
        when(is_excluded(), "excluded")
        .when(~is_export_type(export_type), "other_type")
        .otherwise("selected")
    )
    if start_date is not None:
        decision = (
            when(col("file_date").isNull(), "undated")
            .when(col("file_date") < start_date, "too_early")
            .otherwise(decision)
        )
    return with_lineage(files).withColumn("decision", decision)


def daily_files(files: DataFrame, settings: Settings) -> DataFrame:
    """Select the daily summary files and add lineage. Also supports streaming DataFrames."""
    classified = with_selection_decision(
        files, settings.daily_type, settings.start_date
    )
    return classified.filter("decision = 'selected'").drop("decision")


def typed_files(files: DataFrame, settings: Settings) -> DataFrame:
    """Select files of the configured types, adding lineage and their matching ``export_types``."""
    matched_types = array(
        *(when(is_export_type(name), name) for name in settings.export_types)
    )
    files = with_lineage(files.filter(~is_excluded()))
    if settings.start_date is not None:
        files = files.filter(col("file_date") >= settings.start_date)
    return files.withColumn("export_types", array_compact(matched_types)).filter(
        "size(export_types) > 0"
    )


def validate_file_bodies(files: DataFrame) -> DataFrame:
    """Add each file's ``status`` (``ok``, ``repaired`` or ``rejected``) and ``record_count``."""
    body = col("body")
    status = (
        when(col("record_count").isNull(), "rejected")
        .when(json_records.starts_with_array(body), "ok")
        .otherwise("repaired")
    )
    counted = with_columns_evaluated_once(
        files,
        record_count=json_records.count_records(json_records.repair_json_array(body)),
    )
    return counted.withColumns(
        {
            "status": status,
            "record_count": expr("CAST(coalesce(record_count, 0) AS bigint)"),
        }
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Return one row per record, with a ``fields`` map. Rejected files yield no partial records.

    Duplicate keys in a JSON object require ``runtime.REQUIRED_CONF`` to be set on the session.
    """
    records = json_records.parse_records(json_records.repair_json_array(col("body")))
    records_or_null = coalesce(records, array(lit(None).cast("variant")))
    record = col("fields")
    return files.withColumn("fields", explode(records_or_null)).withColumns(
        {
            "rejected": when(record.isNull(), struct("file_path", "body")),
            "fields": object_entries(record),
        }
    )


def explode_unless_rejected(array_col: str) -> Column:
    """Explode ``array_col``, but emit only a single row for a rejected file."""
    return explode_outer(when(col("rejected").isNull(), col(array_col)))


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter("rejected.file_path IS NULL").drop("rejected")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the path and raw body of the files that can't be repaired."""
    return parsed.filter("rejected.file_path IS NOT NULL").select("rejected.*")


def _build_dedup_columns(text: Column) -> list[Column]:
    """Build the ``digest`` and ``spelling`` (number format sort key) from a record's full text."""
    hash_input = concat(
        to_json(struct(*LINEAGE_COLUMNS)), json_records.normalize_numbers(text)
    )
    digest = unhex(sha2(hash_input, 256))
    return [
        digest.alias("digest"),
        json_records.number_format_sort_key(text).alias("spelling"),
    ]


def parse_dailies(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``daily_files`` into full records with typed main fields, keeping duplicates.

    Of the input columns, only the lineage columns and ``passthrough_cols`` are retained.
    """
    fields = col("fields")
    entries = col("entries")
    records = with_columns_evaluated_once(
        parse_files(files).withColumn("entries", object_entries(fields[SAMPLES_FIELD])),
        token=string_value(fields[TOKEN_FIELD]),
        calendar_date=parse_iso_date(string_value(fields[DATE_FIELD])),
        samples=render_variant(fields[SAMPLES_FIELD], entries),
        other_fields=to_json(map_filter(fields, lambda name, _: name != SAMPLES_FIELD)),
    ).withColumn("whole", concat_ws("\n", *PAYLOAD_COLUMNS))
    return records.select(
        "token",
        "calendar_date",
        integer_value(fields[START_FIELD]).alias("start_epoch"),
        integer_value(fields[STEPS_FIELD]).alias("steps"),
        array_size(map_keys(entries)).alias("sample_entries"),
        *LINEAGE_COLUMNS,
        *(
            json_records.restore_number_literals(col(name)).alias(name)
            for name in PAYLOAD_COLUMNS
        ),
        *passthrough_cols,
        *_build_dedup_columns(col("whole")),
        "rejected",
    )


def extract_daily_records(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Run ``parse_dailies``, dropping the rejected files and the deduplication columns."""
    return filter_accepted(parse_dailies(files, *passthrough_cols)).drop(*DEDUP_COLUMNS)


def daily_summaries(files: DataFrame, store: Materializer = stage) -> DataFrame:
    """Return deduplicated daily records, backed by the tables that ``store`` materializes."""
    records = store(with_row_ids(filter_accepted(parse_dailies(files))))
    return deduplicate(records, store=store).drop(*DEDUP_COLUMNS)


def to_summaries(records: DataFrame) -> DataFrame:
    """Project daily records for the wearable operators, mapping JSON null ``samples`` to NULL."""
    summaries = records.drop("other_fields", *DEDUP_COLUMNS)
    return summaries.withColumn("samples", expr("nullif(samples, 'null')"))


def select_most_complete_summaries(summaries: DataFrame) -> DataFrame:
    """Return the summary with the most sample entries for each token and calendar date.

    Tie-breaking is deterministic, so the result doesn't depend on arrival order. The
    ``PAYLOAD_COLUMNS`` are compared last, so omitting them doesn't affect the other output columns.
    """
    columns = [name for name in DAILY_SUMMARIES.names if name in summaries.columns]
    payload = [name for name in PAYLOAD_COLUMNS if name in columns]
    sort_key = struct(
        "sample_entries", "file_date", "file_name", "steps", "start_epoch", *payload
    )
    return (
        summaries.dropna(subset=["token", "calendar_date"])
        .groupBy("token", "calendar_date")
        .agg(F.max(sort_key).alias("winner"))
        .select("token", "calendar_date", "winner.*")
        .select(columns)
    )


def parse_typed_files(files: DataFrame) -> DataFrame:
    """Parse ``typed_files`` into records, keeping duplicates.

    A file that matches several export types is read only once. Each record holds its sorted field
    ``names`` and the JSON ``texts`` of their values, from which its cells, types and full text can
    be derived without reparsing. ``text_bytes`` is their approximate combined size.
    """
    fields = col("fields")
    values = col("values")
    joined = col("joined")
    records = with_columns_evaluated_once(
        parse_files(files),
        names=transform(map_keys(fields), json_records.decode_field_name),
        values=transform(
            map_values(fields), lambda v: render_variant(v, object_entries(v))
        ),
    ).withColumn("joined", array_join(values, "\n"))
    # Rendered JSON has no line breaks, so number literals can be restored in one pass over all values.
    texts = when(
        joined != "", split(json_records.restore_number_literals(joined), "\n")
    ).otherwise(values)
    full_text = concat_ws("\n", to_json(map_keys(fields)), joined)
    records = records.withColumn("whole", full_text).select(
        "export_types",
        *LINEAGE_COLUMNS,
        string_value(fields[TOKEN_FIELD]).alias("token"),
        "names",
        texts.alias("texts"),
        octet_length("whole").alias("text_bytes"),
        *_build_dedup_columns(col("whole")),
        "rejected",
    )
    exploded = records.withColumn(
        "export_type", explode_unless_rejected("export_types")
    )
    return exploded.drop("export_types")


def deduplicate_records(records: DataFrame, store: Materializer = stage) -> DataFrame:
    """Deduplicate materialized ``parse_typed_files`` records and add their JSON as ``record``."""
    record_json = json_records.build_json_object(col("names"), col("texts"))
    deduplicated = deduplicate(records, "export_type", store=store).drop(*DEDUP_COLUMNS)
    return deduplicated.withColumns(
        {"field_count": size("names"), "record": record_json}
    )


def typed_records(files: DataFrame) -> DataFrame:
    """Parse ``typed_files`` into deduplicated records, dropping the rejected files."""
    return deduplicate_records(
        stage(with_row_ids(filter_accepted(parse_typed_files(files))))
    )


def get_field_names(records: DataFrame) -> DataFrame:
    """Return the sorted, distinct field ``names`` of each ``export_type``."""
    names = records.selectExpr("export_type", "explode(names) AS name")
    return names.groupBy("export_type").agg(
        expr("sort_array(collect_set(name)) AS names")
    )


def explode_field_values(records: DataFrame) -> DataFrame:
    """Explode records into one row per field: ``table`` (the export type), ``name``, ``text``."""
    values = records.selectExpr("export_type", "inline(arrays_zip(names, texts))")
    return values.toDF("table", "name", "text")


def disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to colliding names, as Spark ignores case in names while JSON doesn't."""
    used_names = {"", *LINEAGE_COLUMNS, "snapshot_date"}
    column_names = []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names.append(name)
    return column_names


def pivot_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot records into one string column per field, followed by the lineage columns.

    Strings are unquoted, and nested values stay JSON. A single hash-based map merge aligns a
    record's values with the columns, so the cost per row is linear in its width.
    """
    if not names:
        return records.select(*LINEAGE_COLUMNS)
    column_map = map_from_arrays(lit(list(names)), array_repeat(lit(0), len(names)))
    field_map = map_from_arrays("names", "texts")
    cells = map_zip_with(
        column_map, field_map, lambda _, __, text: json_records.json_to_cell_text(text)
    )
    return (
        with_columns_evaluated_once(records, cells=map_values(cells))
        .selectExpr(
            *(f"cells[{index}]" for index in range(len(names))), *LINEAGE_COLUMNS
        )
        .toDF(*disambiguate_column_names(names), *LINEAGE_COLUMNS)
    )
