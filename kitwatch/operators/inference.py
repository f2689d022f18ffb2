"""Lossless schema inference from all values of a field, at every nesting depth.

Types widen as needed: integers to doubles, and a field with incompatible types to string. Inside
an object or array, a mixed-type path becomes a variant instead, so each value keeps its own type.
An object with fixed keys is a struct. One with dynamic keys, such as a time series, is a map.

Spark scans the values one nesting level at a time. The driver collects a set of JSON kinds for
each column of the result; map keys are only counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_and,
    coalesce,
    concat_ws,
    count,
    expr,
    inline,
    left,
    lit,
    lower,
    map_entries,
    parse_json,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from kitwatch.functions import json_records
from kitwatch.functions.json_kinds import (
    JsonKind,
    csv_cell_to_json,
    infer_json_kind,
    collapse_series_entries,
)
from kitwatch.operators.frames import with_columns_evaluated_once
from kitwatch.runtime import StagingScope
from kitwatch.schemas import FLAG, LONG, TEXT

# Objects with more distinct keys become maps, and more deeply nested values become variants.
MAX_STRUCT_FIELDS = 200
MAX_NESTING_DEPTH = 8

# Column metadata key that holds the exact name of the source field.
FIELD_NAME = "field"

_SCALAR_TYPES = [
    (JsonKind.STRING, TEXT),
    (JsonKind.BOOLEAN, FLAG),
    (JsonKind.INTEGER | JsonKind.WIDE_INTEGER, LONG),
    (JsonKind.INTEGER | JsonKind.FRACTION, DoubleType()),
]
_KIND_NAMES = {
    "long": "integer",
    "double": "number",
    "boolean": "boolean",
    "struct": "object",
    "map": "object",
    "array": "array",
    "string": "text",
}
_COLUMN_INFO_SCHEMA = pa.schema(
    {"place": pa.int32(), **dict.fromkeys(["table", "field", "kind"], pa.utf8())}
)


class FieldType(NamedTuple):
    data_type: DataType
    has_long_numbers: bool = False

    def convert(self, col: Column) -> Column:
        """Cast a text column to this type. Expects strings unquoted and other values as JSON."""
        if isinstance(self.data_type, (ArrayType, MapType, StructType)):
            col = json_records.quote_long_numbers(col) if self.has_long_numbers else col
            col = parse_json(col)
        return col.cast(self.data_type)


def infer_types(values: DataFrame) -> dict[str, dict[str, FieldType]]:
    """Infer the type of each field ``name`` per ``table`` from the JSON ``text`` of its values."""
    # "place" is a dotted path of hex-encoded names. Array elements and map values have no name.
    levels = [
        values.select(
            concat_ws(".", F.hex("table"), F.hex("name")).alias("place"), "text"
        )
    ]
    struct_paths = set()
    with StagingScope(values.sparkSession) as scope:
        while len(levels) < MAX_NESTING_DEPTH:
            members = scope.stage(_explode_members(levels[-1]))
            parents = _summarise_parents(members).collect()
            level_struct_paths = [
                parent.place for parent in parents if parent.is_struct
            ]
            segment = when(F.col("place").isin(level_struct_paths), F.hex("name"))
            path = concat_ws(".", "place", coalesce(segment, lit("")))
            levels.append(members.select(path.alias("place"), "text"))
            struct_paths.update(level_struct_paths)
            if not any(parent.goes_on for parent in parents):
                break
        classified = with_columns_evaluated_once(
            reduce(DataFrame.union, levels), kind=infer_json_kind(F.col("text"))
        )
        kinds_by_path = dict(classified.groupBy("place").agg(bit_or("kind")).collect())
    return _build_field_types(kinds_by_path, struct_paths)


def _is_nested() -> Column:
    return left("text", lit(1)).isin("{", "[")


def _explode_members(values: DataFrame) -> DataFrame:
    """Explode the objects and arrays at each ``place`` into their members' ``name`` and ``text``."""
    value = F.col("value")
    array_entries = transform(
        json_records.array_elements(value),
        lambda element: struct(
            lit(None).cast("string").alias("key"), element.alias("value")
        ),
    )
    members = coalesce(map_entries(json_records.object_entries(value)), array_entries)
    parsed = json_records.parse_value(collapse_series_entries(F.col("text")))
    return (
        with_columns_evaluated_once(values.filter(_is_nested()), value=parsed)
        .select("place", inline(members))
        .select(
            "place",
            json_records.decode_field_name(F.col("key")).alias("name"),
            json_records.restore_number_literals(to_json(value)).alias("text"),
        )
    )


def _summarise_parents(members: DataFrame) -> DataFrame:
    """Determine whether the keys at each path can be struct fields, and whether it nests further."""
    names = members.groupBy("place", lower("name").alias("folded")).agg(
        expr("min(xxhash64(name)) = max(xxhash64(name)) AS one_spelling"),
        F.max(_is_nested()).alias("goes_on"),
    )
    is_valid_field_name = F.col("one_spelling") & ~F.col("folded").rlike(
        r"\A-?[0-9]*\z"
    )
    return names.groupBy("place").agg(
        (bool_and(is_valid_field_name) & (count("*") <= MAX_STRUCT_FIELDS)).alias(
            "is_struct"
        ),
        F.max("goes_on").alias("goes_on"),
    )


def _build_field_types(
    kinds_by_path: dict[str, int], struct_paths: set[str]
) -> dict[str, dict[str, FieldType]]:
    children = defaultdict(dict)
    for path in sorted(kinds_by_path):
        parent, _, name = path.rpartition(".")
        children[parent][bytes.fromhex(name).decode()] = path
    long_number_paths = {
        ".".join(path.split(".")[:2])
        for path, kinds in kinds_by_path.items()
        if kinds & JsonKind.LONG_NUMBER or path.count(".") == MAX_NESTING_DEPTH
    }

    def resolve_type(path: str, fallback_type: DataType = VariantType()) -> DataType:
        kinds = kinds_by_path.get(path, 0)
        for allowed_kinds, scalar_type in _SCALAR_TYPES:
            if kinds | allowed_kinds == allowed_kinds:
                return scalar_type
        if (
            kinds not in (JsonKind.OBJECT, JsonKind.ARRAY)
            or path.count(".") == MAX_NESTING_DEPTH
        ):
            return fallback_type
        if kinds == JsonKind.ARRAY:
            return ArrayType(resolve_type(f"{path}."))
        if path in struct_paths:
            return StructType(
                [
                    StructField(name, resolve_type(child))
                    for name, child in children[path].items()
                ]
            )
        return MapType(TEXT, resolve_type(f"{path}."))

    return {
        bytes.fromhex(table).decode(): {
            name: FieldType(resolve_type(path, TEXT), path in long_number_paths)
            for name, path in children[table].items()
        }
        for table in [parent for parent in children if "." not in parent]
    }


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename the columns by position so that their names need no quoting."""
    return df.toDF(*(f"cell_{index}" for index in range(len(df.columns))))


def cast_columns(df: DataFrame, types: Mapping[str, FieldType]) -> DataFrame:
    """Cast the leading string columns, which must match the fields in ``types`` by position."""
    positional_df = _with_positional_names(df)
    columns = list(zip(map(F.col, positional_df.columns), df.columns))
    typed_columns = [
        field_type.convert(col).alias(alias, metadata={FIELD_NAME: name})
        for (col, alias), (name, field_type) in zip(columns, types.items())
    ]
    return positional_df.select(
        *typed_columns, *(col.alias(alias) for col, alias in columns[len(types) :])
    )


def with_inferred_types(
    df: DataFrame, fields: Sequence[str] | None = None, missing: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns, such as those of a CSV file, to types inferred from all their values.

    ``fields`` names the leading columns to convert, by default all. Values that match one of the
    ``missing`` markers, such as ``nan``, become null, except in a column that stays a string.
    """
    fields = list(df.columns if fields is None else fields)
    positional_df = _with_positional_names(df)
    col_names = positional_df.columns[: len(fields)]
    if not col_names:
        return df

    def nullify_missing(name: str) -> Column:
        return when(~F.col(name).isin(list(missing)), F.col(name))

    values = positional_df.unpivot([], col_names, "name", "cell").withColumn(
        "table", lit("")
    )
    inferred = infer_types(
        with_columns_evaluated_once(
            values, text=csv_cell_to_json(nullify_missing("cell"))
        )
    ).get("", {})
    types = [inferred.get(name, FieldType(TEXT)) for name in col_names]
    cleaned = {
        name: nullify_missing(name)
        for name, field_type in zip(col_names, types)
        if field_type.data_type != TEXT
    }
    return cast_columns(
        positional_df.withColumns(cleaned).toDF(*df.columns), dict(zip(fields, types))
    )


def describe_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column produced by :func:`cast_columns`: its kind, non-null count and maximum.

    ``leaf_values`` counts the strings, numbers and booleans at any depth.
    """
    columns, profiles = [], []
    for name, table in tables.items():
        positional_df = _with_positional_names(table)
        # A placeholder profile gives the array an element type when the table has no fields.
        cell_profiles = [_profile_cell(-1, lit(""), "text")]
        for col_name, field in zip(positional_df.columns, table.schema):
            if FIELD_NAME in field.metadata:
                kind = _KIND_NAMES[field.dataType.typeName()]
                cell_profiles.append(_profile_cell(len(columns), F.col(col_name), kind))
                columns.append((len(columns), name, field.metadata[FIELD_NAME], kind))
        profiles.append(positional_df.select(inline(array(*cell_profiles))))
    by_column = reduce(DataFrame.union, profiles).groupBy("place")
    stats = by_column.agg(
        expr("count(*) AS table_rows"),
        expr("count(leaves) AS filled_cells"),
        expr("coalesce(sum(leaves), 0) AS leaf_values"),
        F.max("integer").alias("max_integer"),
        F.max("number").alias("max_number"),
    )
    column_info = pa.Table.from_pylist(
        [dict(zip(_COLUMN_INFO_SCHEMA.names, row)) for row in columns],
        _COLUMN_INFO_SCHEMA,
    )
    return spark.createDataFrame(column_info).join(stats, "place").drop("place")


def _profile_cell(column_index: int, col: Column, kind: str) -> Column:
    is_nested = kind in ("object", "array")
    leaf_count = (
        json_records.count_leaves(to_json(col))
        if is_nested
        else when(col.isNotNull(), 1)
    )
    return struct(
        lit(column_index).alias("place"),
        leaf_count.alias("leaves"),
        (col if kind == "integer" else lit(None).cast("bigint")).alias("integer"),
        (col if kind == "number" else lit(None).cast("double")).alias("number"),
    )
