"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    date_sub,
    expr,
    inline,
    row_number,
    struct,
    xxhash64,
)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def join_with_hash_key(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows on ``keys``, adding their hash as an extra join key.

    Spark runs a join with an aggregate on the same keys in the aggregate's stage, where it can
    neither split a skewed partition nor see the aggregate's actual size. The hash forces a separate
    shuffle on both sides, so adaptive query execution can split skewed partitions or switch to a
    broadcast join. It also speeds up sorting of keys with common prefixes, such as paths and IMEIs.
    """
    left, right = (df.withColumn("_hash", xxhash64(*keys)) for df in (rows, lookup))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    The optimizer inlines an ordinary column's expression into every downstream filter on it,
    including null checks inferred from joins. Wrapping the columns in a generator blocks that
    predicate pushdown.
    """
    column_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(column_struct)))


def consecutive_date_group(keys: Sequence[str], date_col: str = "date") -> Column:
    """Return a group ID for each run of consecutive dates per ``keys`` (gaps and islands).

    Dates must be unique within each partition.
    """
    return date_sub(
        date_col, row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    )
