"""Metadata extraction from file paths. Sensor files are never opened; only their paths are used."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    sha2,
    substring_index,
    when,
)

from kitwatch.functions.text import blank_as_null, full_match
from kitwatch.functions.times import ISO_DATE, try_parse_date


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def extract_iso_date(path: Column) -> Column:
    """Extract the first ``yyyy-MM-dd``, so directories take precedence over the file name."""
    return try_parse_date(regexp_extract(path, ISO_DATE, 0))


def extract_folder_date(path: Column) -> Column:
    """Extract the date from the first ``yyyy/MM/dd/`` directories in a path."""
    # Consuming the non-digit prefix at once is faster than attempting a match at each character.
    date_dirs = regexp_extract(path, r"(?s)\A\D*+.*?(\d{4}/\d\d/\d\d)/", 1)
    return try_parse_date(replace(date_dirs, lit("/"), lit("-")))


def extract_imei(path: Column) -> Column:
    """Extract the first 15-digit sequence that immediately precedes ``.txt``."""
    # Matching the extension with a lookbehind is three times faster than trying at every digit.
    return blank_as_null(regexp_extract(path, r"\.txt(?<=(\d{15})\.txt)", 1))


def is_under(path: Column, root: str) -> Column:
    return path.startswith(root.rstrip("/") + "/")


def get_sensor_family(path: Column, air_root: str, track_root: str) -> Column:
    """Return ``air`` or ``track`` based on the file's root directory; null if under neither."""
    return when(is_under(path, air_root), "air").when(
        is_under(path, track_root), "track"
    )


def safe_folder_name(label: Column) -> Column:
    """Convert an arbitrary label to a safe directory name.

    Labels that are already safe are unchanged. Others are sanitized and suffixed with a hash, to
    prevent collisions and path traversal.
    """
    label = coalesce(label, lit(""))
    sanitized = right(regexp_replace(label, r"[^\w.-]+", "_"), lit(80))
    digest = left(sha2(label, 256), lit(16))
    return when(full_match(label, r"[A-Za-z0-9][\w.-]{0,99}"), label).otherwise(
        concat_ws("~", sanitized, digest)
    )
