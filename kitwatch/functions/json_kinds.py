"""Classification of JSON values for lossless column type inference."""

from __future__ import annotations

from enum import IntFlag, auto

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, length, lit, regexp_replace, when

from kitwatch.functions import json_records
from kitwatch.functions.text import full_match

# A double preserves 15 significant digits, except at extremely large or small magnitudes.
_DOUBLE_SAFE_DIGITS = 15
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_SERIES_ENTRY = r' ?+"\d++": ?+\d{1,9}+'


class JsonKind(IntFlag):
    """JSON value kinds. A column's type is inferred from the set of kinds it contains."""

    INTEGER = auto()
    # A 64-bit integer that would lose precision as a double.
    WIDE_INTEGER = auto()
    # Any other number: FRACTION if it round-trips through a double, otherwise LONG_NUMBER.
    FRACTION = auto()
    LONG_NUMBER = auto()
    BOOLEAN = auto()
    STRING = auto()
    OBJECT = auto()
    ARRAY = auto()


def infer_json_kind(text: Column) -> Column:
    """Return the :class:`JsonKind` of already trimmed JSON text as an integer, or 0 for null."""
    is_integer = full_match(text, "-?[0-9]++") & text.try_cast("bigint").isNotNull()
    lossless_kind = when(is_integer, JsonKind.INTEGER.value).otherwise(
        JsonKind.FRACTION.value
    )
    lossy_kind = when(is_integer, JsonKind.WIDE_INTEGER.value).otherwise(
        JsonKind.LONG_NUMBER.value
    )
    return (
        when(text.isNull() | (text == "null"), 0)
        .when(text.startswith('"'), JsonKind.STRING.value)
        .when(text.startswith("{"), JsonKind.OBJECT.value)
        .when(text.startswith("["), JsonKind.ARRAY.value)
        .when(text.isin("true", "false"), JsonKind.BOOLEAN.value)
        .when(_round_trips_as_double(text), lossless_kind)
        .otherwise(lossy_kind)
    )


def _round_trips_as_double(number: Column) -> Column:
    double = number.try_cast("double")
    significand = btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))
    is_safe = (length(significand) <= _DOUBLE_SAFE_DIGITS) & F.abs(double).between(
        1e-307, 1e308
    )
    formatted = when(F.abs(double) < float("inf"), double.cast("string"))
    round_trips = json_records.normalize_number(
        number
    ) == json_records.normalize_number(formatted)
    return when(is_safe, True).otherwise(round_trips)


def csv_cell_to_json(cell: Column) -> Column:
    """Return JSON of the same kind as a CSV cell. Zero-padded numbers are IDs, hence strings."""
    is_nested = cell.rlike(r"\A[\[{]") & json_records.parse_value(cell).isNotNull()
    is_literal = full_match(cell, f"true|false|{_NUMBER}")
    return when(is_literal | is_nested, cell).when(cell.isNotNull(), '""')


def collapse_series_entries(text: Column) -> Column:
    """Collapse consecutive time-series entries into one, preserving the JSON's value kinds."""
    return regexp_replace(
        text, rf"(?<=[{{,]){_SERIES_ENTRY},(?={_SERIES_ENTRY}[,}}])", ""
    )
