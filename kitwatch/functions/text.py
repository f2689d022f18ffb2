"""Parsing and validation of string values from spreadsheets and CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    concat,
    flatten,
    left,
    length,
    lit,
    lpad,
    nullif,
    sequence,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

# Strings that represent null in text snapshots.
MISSING_MARKERS = ("", "nan", "None")


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def blank_as_null(text: Column) -> Column:
    return nullif(text, lit(""))


def marker_as_null(text: Column) -> Column:
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_count(text: Column) -> Column:
    """Parse a count of up to ten digits. Accepts ``240.0``, as found in columns with nulls."""
    return when(
        full_match(text, r"[0-9]{1,10}(?:\.0)?"),
        substring_index(text, ".", 1).cast("bigint"),
    )


def parse_signed_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, allowing an all-zero fractional part."""
    digits = substring_index(text, ".", 1)
    return when(full_match(text, r"[-+]?[0-9]++(?:\.0*+)?"), digits.try_cast("bigint"))


def is_imei(text: Column) -> Column:
    return full_match(text, "[0-9]{15}")


def imei_correction_candidates(typed: Column) -> Column:
    """Return the valid IMEIs obtained by restoring leading zeros or fixing a one-character typo.

    There are at most 151 candidates, so they can be matched with an equi-join instead of comparing
    the entered number with every device.
    """
    typed = trim(typed)
    insertions = lit(["", *"0123456789"])

    def edits_at(position: Column) -> Column:
        # Insert if the input is too short; otherwise replace or delete the character at position.
        suffix_start = position + (length(typed) >= 15).cast("int")
        prefix = left(typed, position - 1)
        suffix = substr(typed, suffix_start)
        return transform(insertions, lambda digit: concat(prefix, digit, suffix))

    edits = flatten(transform(sequence(lit(1), lit(16)), edits_at))
    padded = when(length(typed) <= 15, lpad(typed, 15, "0"))
    return array_distinct(F.filter(array_append(edits, padded), is_imei))
