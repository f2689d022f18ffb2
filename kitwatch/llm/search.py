"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from kitwatch.llm import arrays
from kitwatch.runtime import StagingScope, stage

_INT64_INFO = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert ``vec_id`` and ``embedding`` rows to sparse integer vectors for :func:`top_k`.

    Component ``x`` at index ``i`` becomes term ``i`` with weight ``floor(scale * x)``. Vectors that
    are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    weights = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select(
        col("vec_id").cast("long"),
        transform("embedding", lambda _, index: index.cast("long")).alias("terms"),
        weights.alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and two integer arrays of equal length, ``terms`` and ``weights``.
    Candidates are hash-partitioned into shards of about ``shard_rows`` rows and queries into blocks
    of about ``block_queries``. Each task builds an inverted index for one shard, scores one block
    against it and keeps the top ``k`` per query; the partial results are then merged. Nothing is
    broadcast, so both sides can be arbitrarily large.

    A query never matches its own id. Ties are broken by the smaller id, and a query with fewer than
    ``k`` candidates returns all of them. Missing terms have weight 0, so empty vectors score 0.
    Scores are exact and saturate at the int64 limits. Rows with a null in any of the three columns
    are dropped, and duplicate rows count once. Distinct vectors that share an id are ranked
    independently. Other columns are ignored, and empty input returns no rows.
    """
    with StagingScope(queries.sparkSession) as staging:
        queries, candidates = (
            staging.stage(_filter_valid_vectors(df)) for df in (queries, candidates)
        )
        num_blocks = queries.count() // block_queries + 1
        num_shards = candidates.count() // shard_rows + 1
        tile_keys = ["shard", "block"]
        tiled_queries = queries.select(
            "*",
            _explode_buckets(num_shards, "shard"),
            _assign_bucket(num_blocks, "block"),
        )
        tiled_candidates = candidates.select(
            "*",
            _assign_bucket(num_shards, "shard"),
            _explode_buckets(num_blocks, "block"),
        )
        matches = tiled_queries.groupBy(*tile_keys).cogroup(
            tiled_candidates.groupBy(*tile_keys)
        )
        matches = matches.applyInArrow(
            partial(_search_shard, k),
            "query_id long, fingerprint long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id", "fingerprint").orderBy(
            desc("score"), "vec_id"
        )
        return stage(
            matches.withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "CAST(vec_id AS long)",
            "CAST(terms AS array<long>)",
            "CAST(weights AS array<long>)",
        )
        .dropna()
        .filter(
            "size(terms) = size(weights) AND NOT exists(concat(terms, weights), x -> x IS NULL)"
        )
        .withColumn("fingerprint", xxhash64("vec_id", "terms", "weights"))
        .distinct()
    )


def _assign_bucket(num_buckets: int, output_col: str) -> Column:
    return pmod("fingerprint", lit(num_buckets)).cast("int").alias(output_col)


def _explode_buckets(num_buckets: int, output_col: str) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1))).alias(output_col)


def _get_nonzero_entries(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term and weight of every nonzero entry, in row order."""
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    rows = arrays.bounds_to_segment_ids(terms.offsets.to_numpy())
    terms = terms.flatten().to_numpy()
    weights = weights.flatten().to_numpy()
    is_nonzero = weights != 0
    return rows[is_nonzero], terms[is_nonzero], weights[is_nonzero]


def _search_shard(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    candidate_ids = shard["vec_id"].to_numpy()
    rows, terms, weights = _get_nonzero_entries(shard)
    term_order = np.argsort(terms, kind="stable")
    rows, terms, weights = rows[term_order], terms[term_order], weights[term_order]
    max_abs_weight = np.abs(weights.astype(float)).max(initial=0)

    query_rows, query_terms, query_weights = _get_nonzero_entries(queries)
    starts, ends = (
        np.searchsorted(terms, query_terms, side) for side in ("left", "right")
    )
    bounds = np.searchsorted(query_rows, np.arange(len(queries) + 1))
    results = [np.empty((3, 0), np.int64)]
    for query_index, query_id in enumerate(queries["vec_id"].to_pylist()):
        query_slice = slice(bounds[query_index], bounds[query_index + 1])
        # Fall back to arbitrary-precision Python integers if the sum could overflow int64.
        score_dtype = (
            np.int64
            if max_abs_weight * np.abs(query_weights[query_slice] * 1.0).sum() < 2**62
            else object
        )
        scores = np.zeros(len(candidate_ids), score_dtype)
        for start, end, weight in zip(
            starts[query_slice], ends[query_slice], query_weights[query_slice].tolist()
        ):
            postings = weights[start:end].astype(score_dtype, copy=False)
            np.add.at(scores, rows[start:end], postings * weight)
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        eligible_rows = np.flatnonzero(candidate_ids != query_id)
        top_rows = eligible_rows[_select_top_k_indices(scores[eligible_rows], k)]
        results.append(
            np.stack(
                [
                    np.full(len(top_rows), query_index),
                    candidate_ids[top_rows],
                    scores[top_rows],
                ]
            )
        )
    query_indices, match_ids, match_scores = np.concatenate(results, axis=1)
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_indices),
            "fingerprint": queries["fingerprint"].take(query_indices),
            "vec_id": match_ids,
            "score": match_scores,
        }
    )


def _select_top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in linear time; ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
