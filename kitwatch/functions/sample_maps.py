"""Packed heart-rate series: text such as ``{'15': 60, '30': None}``, or the same as JSON.

Keys are seconds after the summary's start; values are readings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    from_json,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    octet_length,
    replace,
    size,
    sort_array,
    transform,
    try_add,
    when,
    zip_with,
)

from kitwatch.functions.text import full_match

# An offset has at most nine digits.
MAX_OFFSET = 10**9

# Possessive quantifiers keep matching linear and avoid stack overflows on long maps.
_SPACE = r"[ \t\r\n]*+"
_INTEGER = r"-?+\d{1,9}+"
_ENTRY = f"""(?:'{_INTEGER}'|"{_INTEGER}"){_SPACE}:{_SPACE}(?:{_INTEGER}|None|null){_SPACE}"""
_EMPTY_MAP = rf"{_SPACE}\{{{_SPACE}\}}{_SPACE}"
# Fast path: nearly every entry uses one of two formats. Trying those first halves the match time.
_COMMON_ENTRY = r"""'\d{1,9}+': \d{1,9}+, |"\d{1,9}+":\d{1,9}+,"""
_NON_EMPTY_MAP = (
    rf"{_SPACE}\{{(?:{_COMMON_ENTRY}|{_SPACE}{_ENTRY}, ?+)*+{_SPACE}{_ENTRY}\}}{_SPACE}"
)


def map_status(text: Column) -> Column:
    """Return ``missing``, ``empty``, ``ok`` or ``bad``. Any malformed entry makes a map ``bad``."""
    return (
        when(text.isNull(), "missing")
        .when(full_match(text, _EMPTY_MAP), "empty")
        .when(full_match(text, _NON_EMPTY_MAP), "ok")
        .otherwise("bad")
    )


def count_readings(text: Column) -> Column:
    """Count the non-null readings in an ``ok`` map."""

    def count_char(char: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(char)))

    # Every entry has one colon, and both "None" and "null" contain exactly one "n".
    return count_char(":") - count_char("n")


def parse_sample_map(text: Column) -> Column:
    """Parse an ``ok`` map as ``map<string,int>``, keeping all entries, including duplicate keys."""
    as_json = replace(text, lit("None"), lit("null"))
    return from_json(as_json, "map<string,int>", {"allowNumericLeadingZeros": "true"})


def entry_offsets(sample_map: Column) -> Column:
    return map_keys(sample_map).cast("array<int>")


def reading_epochs(sample_map: Column, start_epoch: Column) -> Column:
    """Return the epochs of a parsed map's non-null readings in source order; null on overflow."""
    non_null_samples = map_filter(sample_map, lambda _, reading: reading.isNotNull())
    return transform(
        map_keys(non_null_samples),
        lambda offset: try_add(start_epoch, offset.cast("int")),
    )


def readings_by_offset(sample_map: Column) -> Column:
    """Convert a parsed map to ``map<int,int>``, keeping the maximum reading for each offset."""
    entries = sort_array(
        map_entries(sample_map).cast("array<struct<key: int, value: int>>")
    )
    next_entries = F.slice(entries, 2, size(entries))
    last_per_key = zip_with(
        entries, next_entries, lambda a, b: when(~a["key"].eqNullSafe(b["key"]), a)
    )
    return map_from_entries(array_compact(last_per_key))
