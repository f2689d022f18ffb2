"""Global ranks and running aggregates that avoid moving all rows into a single partition."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    monotonically_increasing_id,
    shiftright,
)

# monotonically_increasing_id() stores the partition id above this many low bits.
_PARTITION_SHIFT = 33


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a unique ``rank`` column that increases with ``order_by`` but is not consecutive.

    The values depend on how the sort is partitioned, so materialize the result before using it.
    """
    return df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id())


def get_rank_partition(rank_col: str) -> Column:
    """Return the id of the sort partition that produced a rank. Ranks are consecutive within it."""
    return shiftright(rank_col, _PARTITION_SHIFT)


def with_exclusive_scan(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    order_col: str = "rank",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``agg_func(value)`` over all preceding rows with the same ``keys``; null for the first.

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``, and ``order_col`` must hold a rank from
    :func:`with_rank` or its negation. Rows are scanned in blocks, one per sort partition, and only
    the block totals are scanned across partitions, so skewed keys are safe.
    """

    def preceding_window(partition_by: Sequence[str], order_by: str):
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_keys = [*keys, "block"]
    df = df.withColumn("block", get_rank_partition(order_col))
    block_prefixes = (
        df.groupBy(*block_keys)
        .agg(agg_func(value).alias("total"))
        .select(
            *block_keys,
            agg_func(col("total"))
            .over(preceding_window(keys, "block"))
            .alias("carried"),
        )
        .filter("carried IS NOT NULL")
    )
    local_prefix = col("inside")
    block_prefix = col("carried")
    combined = {F.sum: operator.add, F.min: least, F.max: greatest}[agg_func](
        local_prefix, block_prefix
    )
    return (
        df.withColumn(
            "inside", agg_func(value).over(preceding_window(block_keys, order_col))
        )
        .join(block_prefixes, block_keys, "left")
        .withColumn(output_col, coalesce(combined, local_prefix, block_prefix))
        .drop("block", "inside", "carried")
    )
