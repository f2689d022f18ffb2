"""Filter pushdown on file paths: select matching files and prune directories from the listing."""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import datasource as pushed

# Patterns for extracting a date from a path. The first match is used, so a dated directory
# determines the date of everything under it.
DATE_LAYOUTS = {
    "iso": re.compile(r"(\d{4})-(\d\d)-(\d\d)", re.ASCII),
    "folders": re.compile(r"(\d{4})/(\d\d)/(\d\d)/", re.ASCII),
}

_COMPARISONS = {
    pushed.EqualTo: operator.eq,
    pushed.GreaterThan: operator.gt,
    pushed.GreaterThanOrEqual: operator.ge,
    pushed.LessThan: operator.lt,
    pushed.LessThanOrEqual: operator.le,
    pushed.In: lambda value, choices: value in choices,
    pushed.StringStartsWith: str.startswith,
    pushed.StringEndsWith: str.endswith,
    pushed.StringContains: operator.contains,
}
_PATH_COLUMNS = [("file_path",), ("file_name",), ("file_date",)]


@dataclass(frozen=True)
class PathFilter:
    """Predicates that can be evaluated from a file's path alone.

    Attributes:
        dates: The ``DATE_LAYOUTS`` key used to parse dates from paths.
        name_pattern: Pattern that must match the whole file name. The only wildcard is ``%``,
            which matches any text.
        path_word: Substring that must occur in the lowercased path.
        conditions: Pushed-down Spark filters that satisfy :func:`is_path_filter`.
    """

    dates: str = "iso"
    name_pattern: str = "%"
    path_word: str = ""
    conditions: tuple[pushed.Filter, ...] = ()

    def narrowed(self, *more: pushed.Filter) -> PathFilter:
        return PathFilter(
            self.dates, self.name_pattern, self.path_word, self.conditions + more
        )

    def is_dated(self, path: str) -> bool:
        return DATE_LAYOUTS[self.dates].search(path) is not None

    def date_of(self, path: str) -> date | None:
        match = DATE_LAYOUTS[self.dates].search(path)
        try:
            return match and date(*map(int, match.groups()))
        except ValueError:
            return None

    def describe(self, folder: str, name: str) -> tuple[str, str, date | None] | None:
        """Return a file's path, name and date, or None if it doesn't match the filter."""
        path = folder + name
        if (
            not _matches_pattern(name, self.name_pattern)
            or self.path_word not in path.lower()
        ):
            return None
        values = path, name, self.date_of(path)
        results = (
            _evaluate_filter(c, values[_PATH_COLUMNS.index(_unwrap_not(c).attribute)])
            for c in self.conditions
        )
        return values if all(results) else None

    def enters(self, folder: str) -> bool:
        """Return whether any file under ``folder`` could match. ``folder`` must end with a slash."""
        return all(self._could_hold(condition, folder) for condition in self.conditions)

    def _could_hold(self, condition: pushed.Filter, folder: str) -> bool:
        column = _unwrap_not(condition).attribute[0]
        if column == "file_date":
            return not self.is_dated(folder) or _evaluate_filter(
                condition, self.date_of(folder)
            )
        if column == "file_name":
            return True
        if isinstance(condition, pushed.StringStartsWith):
            return folder.startswith(condition.value) or condition.value.startswith(
                folder
            )
        if isinstance(condition, (pushed.EqualTo, pushed.In)):
            paths = (
                condition.value
                if isinstance(condition, pushed.In)
                else [condition.value]
            )
            return any(path.startswith(folder) for path in paths)
        # A prefix or substring match on a directory's path also holds for every path under it.
        is_inherited = isinstance(
            _unwrap_not(condition), (pushed.StringStartsWith, pushed.StringContains)
        )
        return not (
            is_inherited and isinstance(condition, pushed.Not)
        ) or _evaluate_filter(condition, folder)


def is_path_filter(condition: pushed.Filter) -> bool:
    """Return whether :class:`PathFilter` can evaluate a filter with the same semantics as Spark."""
    predicate = _unwrap_not(condition)
    if isinstance(predicate, pushed.In) and None in predicate.value:
        return False
    supported_types = (pushed.IsNull, pushed.IsNotNull, *_COMPARISONS)
    return (
        isinstance(predicate, supported_types) and predicate.attribute in _PATH_COLUMNS
    )


def _unwrap_not(condition: pushed.Filter) -> pushed.Filter:
    return condition.child if isinstance(condition, pushed.Not) else condition


def _evaluate_filter(condition: pushed.Filter, value: object) -> bool:
    """Evaluate a filter with SQL null semantics: null fails both a comparison and its negation."""
    predicate = _unwrap_not(condition)
    if isinstance(predicate, (pushed.IsNull, pushed.IsNotNull)):
        result = (value is None) == isinstance(predicate, pushed.IsNull)
    elif value is None:
        return False
    else:
        result = _COMPARISONS[type(predicate)](value, predicate.value)
    return result == (predicate is condition)


def _matches_pattern(name: str, pattern: str) -> bool:
    if "%" not in pattern:
        return name == pattern
    prefix, *infixes, suffix = pattern.split("%")
    remainder = name[len(prefix) :]
    for infix in filter(None, infixes):
        _, found, remainder = remainder.partition(infix)
        if not found:
            return False
    return name.startswith(prefix) and remainder.endswith(suffix)
