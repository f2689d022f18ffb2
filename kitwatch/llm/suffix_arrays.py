"""Suffix array and longest common prefix (LCP) construction using only DataFrame operations.

The input has one row per sequence position: the document's ``DOC_KEY``, the ``position``, a 64-bit
``symbol``, and the number of symbols ``remaining`` from there to the end of the sequence.
A document may contain several sequences; positions are consecutive within each one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bool_or,
    coalesce,
    col,
    expr,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    when,
    zip_with,
)

from kitwatch.llm.documents import DOC_KEY
from kitwatch.llm.scans import with_exclusive_scan, with_rank
from kitwatch.runtime import StagingScope

POSITION_KEY = [*DOC_KEY, "position"]

# Number of ranks in each pass's sort key. Four gives two prefix-doubling steps for one sort.
_RANKS_PER_PASS = 4


def document_window() -> WindowSpec:
    return Window.partitionBy(*DOC_KEY).orderBy("position")


def build_suffix_array(symbols: DataFrame, staging: StagingScope) -> DataFrame:
    """Add each suffix's ``rank`` in sorted order and its ``lcp`` with the preceding suffix.

    Ties are broken by ``POSITION_KEY``. The result depends on tables staged in ``staging``.
    """
    ranked = staging.stage(
        with_rank(_rank_by_prefix_doubling(symbols, staging), "ranks", *POSITION_KEY)
    )
    return _with_lcp(ranked, staging).select(*symbols.columns, "rank", "lcp")


def _rank_by_prefix_doubling(symbols: DataFrame, staging: StagingScope) -> DataFrame:
    """Add ``ranks``, which order the suffixes by their first 1, 4, 16, ... symbols.

    A sequence is finished once each of its suffixes is unique or has been compared in full.
    Only distinct prefixes are sorted, so a prefix may be shared by any number of suffixes.
    """
    sequence_window = Window.partitionBy(*DOC_KEY, col("position") + col("remaining"))
    ordered_window = sequence_window.orderBy("position")
    sort_keys = [f"part_{i}" for i in range(_RANKS_PER_PASS)]

    def with_sort_keys(df: DataFrame, rank_col: str, prefix_length: int) -> DataFrame:
        # Pad past the end of a sequence with a sentinel that sorts before every rank.
        lead_ranks = {
            name: coalesce(
                lead(rank_col, i * prefix_length).over(ordered_window), lit(-(2**63))
            )
            for i, name in enumerate(sort_keys)
        }
        return df.withColumns(lead_ranks)

    pending = symbols.withColumns(
        {
            "ranks": array("symbol"),
            "previous": lag("symbol").over(ordered_window),
            "tied": lit(True),
        }
    )
    pending, prefix_length, finished = (
        staging.stage(with_sort_keys(pending, "symbol", 1)),
        1,
        [],
    )
    while not finished or not pending.isEmpty():
        prefixes = pending.groupBy(*sort_keys).agg(expr("count(*) > 1 AS shared"))
        has_full_prefix = col("remaining") >= prefix_length
        ranks = when(has_full_prefix, array_append("ranks", col("rank"))).otherwise(
            col("ranks")
        )
        prefix_length *= _RANKS_PER_PASS
        refined = pending.join(
            staging.stage(with_rank(prefixes, *sort_keys)), sort_keys
        )
        tied = bool_or(col("shared") & (col("remaining") >= prefix_length)).over(
            sequence_window
        )
        refined = staging.stage(
            with_sort_keys(refined, "rank", prefix_length)
            .withColumns({"ranks": ranks, "tied": tied})
            .drop("rank", "shared")
        )
        finished.append(refined.filter("NOT tied"))
        pending = refined.filter("tied")
    return reduce(DataFrame.unionByName, finished).drop("tied", *sort_keys)


def _with_lcp(suffixes: DataFrame, staging: StagingScope) -> DataFrame:
    """Add ``lcp`` using the irreducible LCP method of Kärkkäinen, Manzini and Puglisi (2009).

    If a suffix and its predecessor in sorted order are preceded by the same symbol, their LCP is
    one less than that of the previous position. The remaining pairs are compared directly, within
    the bounds implied by their ranks, for a total of O(n log n) comparisons.
    """
    suffix_struct = struct("rank", *POSITION_KEY, "remaining", "previous", "ranks")
    rank_matches = zip_with(
        "ranks", "other.ranks", lambda left, right: left.eqNullSafe(right)
    )
    matching_levels = array_position(array_append(rank_matches, False), False) - 1

    def clamp_length(length: Column) -> Column:
        return least(floor(length), "remaining", "other.remaining").cast("int")

    pairs = staging.stage(
        with_exclusive_scan(suffixes, "other", F.max, suffix_struct)
        .withColumn(
            "beyond", F.pow(lit(_RANKS_PER_PASS), coalesce(matching_levels, lit(0)))
        )
        .withColumn("at_least", clamp_length(col("beyond") / _RANKS_PER_PASS))
        .withColumn("at_most", clamp_length(col("beyond") - 1))
        .withColumn("reducible", expr("(previous = other.previous) IS TRUE"))
        .withColumn(
            "other", col("other").dropFields("rank", "remaining", "previous", "ranks")
        )
        .drop("ranks", "previous", "beyond")
    )
    probes = pairs.filter("NOT reducible AND at_least < at_most").select(
        *POSITION_KEY, "other", expr("explode(sequence(at_least, at_most - 1)) AS step")
    )
    probes = _with_symbol(probes, suffixes, "other.", "theirs")
    mismatches = (
        _with_symbol(probes, suffixes, "", "ours")
        .filter("ours != theirs")
        .groupBy(*POSITION_KEY)
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = expr("if(reducible, NULL, position + coalesce(mismatch, at_most))")
    lcp = last(match_end, ignorenulls=True).over(document_window()) - col("position")
    return pairs.join(staging.stage(mismatches), POSITION_KEY, "left").withColumn(
        "lcp", lcp
    )


def _with_symbol(
    probes: DataFrame, suffixes: DataFrame, key_prefix: str, output_col: str
) -> DataFrame:
    """Look up the symbol at offset ``step`` from the position key qualified by ``key_prefix``."""
    symbols = suffixes.selectExpr(
        *(f"{key} AS at_{key}" for key in POSITION_KEY), f"symbol AS {output_col}"
    )
    same_document = f"{key_prefix}doc = at_doc AND {key_prefix}digest = at_digest"
    join_condition = expr(
        f"{same_document} AND {key_prefix}position + step = at_position"
    )
    return probes.join(symbols, join_condition).select(*probes.columns, output_col)
