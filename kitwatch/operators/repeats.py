"""Deduplication by late materialisation: pick survivors by digest, then filter the full records.

Duplicates share a ``digest``, and the one with the smallest ``spelling``, a short sort key, is kept.
Only those columns and a row id are shuffled to find the survivors. All other rows are marked in a
deletion vector, one bit per row. The full records are never sorted or aggregated, and they aren't
shuffled either if the vector is small enough to broadcast. Otherwise they are joined to it by row
id, 64 rows per join key, so a heavily duplicated record causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from kitwatch.runtime import (
    Materializer,
    can_broadcast,
    materialize_with_metrics,
    stage,
)

DEDUP_COLUMNS = ("digest", "spelling", "row_id")

_WORD = "shiftright(row_id, 6)"
_BIT = "int(row_id & 63)"
# Maximum hash table entry size for a deletion vector word, and for a digest with its spelling.
_WORD_BYTES, _SPELLING_BYTES = 96, 256


def with_row_ids(records: DataFrame) -> DataFrame:
    """Add a unique ``row_id``. It is non-deterministic, so materialise the result before use."""
    return records.withColumn("row_id", monotonically_increasing_id())


def select_surviving_row_ids(records: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``row_id`` to keep for each combination of digest and ``group_cols``."""
    survivor_id = expr("min(struct(spelling, row_id)).row_id AS row_id")
    return records.groupBy("digest", *group_cols).agg(survivor_id).select("row_id")


def build_deletion_vector(records: DataFrame, *group_cols: str) -> DataFrame:
    """Encode the rows to drop as a ``lost_bits`` bitmask per ``lost_word``, omitting zero masks.

    Every row's bit is XORed in once, and again if :func:`select_surviving_row_ids` keeps the row.
    That leaves only the duplicates set and avoids a join on digests.
    """
    return (
        records.select("row_id")
        .union(select_surviving_row_ids(records, *group_cols))
        .groupBy(expr(f"{_WORD} AS lost_word"))
        .agg(expr(f"bit_xor(shiftleft(1L, {_BIT})) AS lost_bits"))
        .filter("lost_bits != 0")
    )


def deduplicate(
    records: DataFrame, *group_cols: str, store: Materializer = stage
) -> DataFrame:
    """Deduplicate materialised :func:`with_row_ids` output; ``store`` holds the deletion vector."""
    deletion_vector = _materialise_with_join_hint(
        build_deletion_vector(records, *group_cols), _WORD_BYTES, store
    )
    is_deleted = expr(f"{_WORD} = lost_word AND getbit(lost_bits, {_BIT}) = 1")
    return records.join(deletion_vector, is_deleted, "left_anti")


def deduplicate_by_min_spelling(records: DataFrame) -> DataFrame:
    """Like :func:`deduplicate`, for materialised records without row ids, each unique per spelling."""
    duplicate_digests = (
        records.groupBy(expr("digest AS respelled"))
        .agg(expr("count(*) AS spellings"), expr("min(spelling) AS least"))
        .filter("spellings > 1")
    )
    min_spellings = _materialise_with_join_hint(
        duplicate_digests, _SPELLING_BYTES, stage
    )
    return records.join(
        min_spellings, expr("digest = respelled AND spelling > least"), "left_anti"
    )


def _materialise_with_join_hint(
    df: DataFrame, row_bytes: int, store: Materializer
) -> DataFrame:
    """Materialise ``df`` and hint a broadcast join if it is small enough, else a shuffle hash join."""
    materialised_df, metrics = materialize_with_metrics(
        store, df, expr("count(*) AS size")
    )
    is_broadcastable = can_broadcast(df.sparkSession, metrics["size"] * row_bytes)
    return materialised_df.hint("broadcast" if is_broadcastable else "shuffle_hash")
