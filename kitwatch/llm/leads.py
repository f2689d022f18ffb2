"""Generate alignment candidates: chains of seed matches between two documents.

1. Every word k-mer is a seed, with k small enough that every repeated passage contains one. Each
   seed is matched to its first and previous occurrence in the corpus, so it yields two matches
   regardless of its frequency.
2. The seeds of a repeat may all point to locations that contain only fragments of it. These
   ambiguous (``doubtful``) regions are matched against each other again, using wide seeds that a
   fragment cannot contain: full windows of the minimum passage length, and gapped seeds made of
   the two ends of such a window.
3. Adjacent seeds are merged. A match, even an isolated one, is dropped only if it provably cannot
   be part of a passage, or if its words are covered by another confirmed passage.
4. The remaining matches for each document pair are chained.

Chance seed matches become more common as the corpus grows, so matches are stored as positions
only. The context fingerprints used to filter them are materialized one pass at a time, so more
matches require more passes rather than more disk space.

Cost scales with corpus size, not the number of document pairs. No exact duplicate of a
minimum-length window is left intact. An edited copy is missed only if every seed it shares with
its source occurs both before that source and between the two, or if it lies mostly within a
confirmed passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kitwatch.llm import arrays, chaining
from kitwatch.llm.documents import DOC_KEY
from kitwatch.llm.excerpts import SOURCE_KEY
from kitwatch.llm.seeds import (
    OFFSET_BITS,
    Block,
    SeedMatches,
    assign_word_positions,
    map_seed_matches,
)
from kitwatch.runtime import StagingScope

# Floating-point tolerance, so a passage exactly at the identity threshold is not rejected.
EPSILON = 1e-9

# Target number of seeding passes and minimum seeds per pass. Small corpora use fewer passes.
_TURNS, _LEAST_TURN = 4, 1 << 21
# Gapped seeds pair a window's two ends at their nominal distance, plus or minus this many words.
_DIAGONAL_TOLERANCE = 2
# Matches that point to the same source block are split into shards of about this size.
_MATCHES_PER_SHARD = 1 << 16
_FILTER_BATCH_SIZE = 1 << 10
# Approximate fingerprint budget for one pass, in bytes per corpus word.
_FINGERPRINTS_PER_PASS = 4


def _long_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.int64())


_MATCH_FIELDS = _long_fields(
    "block", "origin", *DOC_KEY, "n_words", *chaining.Match._fields
)
# Each row is either a match with its source in ``block`` (``proved`` if confirmed to be part of a
# passage), or a document from that block with its ambiguous seed offsets in ``doubtful``.
_MATCH_RESULTS_SCHEMA = pa.schema(
    _MATCH_FIELDS
    | {"proved": pa.bool_()}
    | dict.fromkeys(["words", "doubtful"], pa.binary())
)
_FINGERPRINTED_MATCHES_SCHEMA = pa.schema(_MATCH_FIELDS | {"prints": pa.binary()})
_CHAINS_TYPE = pa.list_(
    pa.list_(pa.struct({name: pa.int32() for name in chaining.Match._fields}))
)
_CANDIDATES_SCHEMA = pa.schema(
    _long_fields(*DOC_KEY, *SOURCE_KEY, "low", "high") | {"chains": _CHAINS_TYPE}
)


@dataclass(frozen=True)
class RepeatConfig:
    """Thresholds and search parameters for repeated passage detection."""

    # Minimum passage length in words, and minimum fraction of those words that need no edit.
    min_words: int = 50
    min_identity: float = 0.8
    # Penalty per skipped word (a matched word scores 1), and the maximum gap length to align.
    gap_cost: float = 0.1
    max_gap: int = 64
    # A document is joined with its source excerpts in batches of about this many words.
    pack_words: int = 1 << 18

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "min_words must be positive, and min_identity above 0 and at most 1"
            )

    @cached_property
    def seed_words(self) -> int:
        """The largest k for which every passage shares at least one k-mer with its source."""
        return max(
            k
            for k in range(1, self.min_words + 1)
            if self.spared(k, self.min_words) > 0
        )

    @cached_property
    def margin(self) -> int:
        """The maximum number of edits allowed in a minimum-length passage."""
        return self.most_edits(self.min_words)

    def most_edits(self, words: int) -> int:
        return int((1 - self.min_identity) * words + EPSILON)

    def spared(self, k: int, words: int) -> int:
        """Return how many of a passage's k-mers remain intact if each edit breaks ``k`` of them."""
        return ceil(words * (1 - k * (1 - self.min_identity)) - EPSILON) - k + 1


def find_candidates(
    keyed_df: DataFrame, repeats: RepeatConfig, staging: StagingScope
) -> DataFrame:
    """Return each document's ``chains`` per source word range [``low``, ``high``).

    The ``pack`` column assigns a document's candidates to batches.
    """
    positioned_df = staging.stage(
        assign_word_positions(keyed_df, gap=repeats.margin + repeats.seed_words + 1)
    )
    matches_df = find_matches(positioned_df, repeats, staging)
    fingerprints_df, corpus_metrics = staging.stage_observed(
        positioned_df.mapInArrow(_fingerprint_words, positioned_df.schema),
        F.sum(F.length("words")).alias("words"),
    )
    staging.release(positioned_df)
    block_counts_df, match_metrics = staging.stage_observed(
        matches_df.groupBy("block").count(), F.sum("count").alias("matches")
    )
    bytes_per_pass = _FINGERPRINTS_PER_PASS * max(
        corpus_metrics["words"] or 0, _TURNS * _LEAST_TURN
    )
    n_passes = ceil(
        (match_metrics["matches"] or 1) * 5 * repeats.min_words / bytes_per_pass
    )
    n_shards = F.ceil(col("count") / (n_passes * _MATCHES_PER_SHARD))
    skewed_blocks_df = staging.stage(
        block_counts_df.select("block", n_shards.alias("shares")).where("shares > 1")
    )

    def run_pass(turn: int) -> DataFrame:
        pass_matches_df = _add_fingerprints(
            matches_df, fingerprints_df, repeats, n_passes, turn
        )
        return staging.stage(
            _build_candidates(
                pass_matches_df, fingerprints_df, skewed_blocks_df, repeats
            )
        )

    doc_window = Window.partitionBy(*DOC_KEY).orderBy(*SOURCE_KEY, "low")
    preceding_words = F.sum(expr("high - low")).over(doc_window) - expr("high - low")
    candidates_df = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    return candidates_df.withColumn("pack", floor(preceding_words / repeats.pack_words))


def _fingerprint_words(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Replace each word hash in the positioned documents with a nonzero one-byte fingerprint."""
    for batch in batches:
        data, bounds = arrays.flatten_bytes(batch["words"])
        fingerprints = np.maximum(data.view(np.uint32).astype(np.uint8), 1)
        words = arrays.segments_to_binary(fingerprints, bounds // 4)
        yield batch.drop_columns(["words"]).append_column("words", words)


def _add_fingerprints(
    matches_df: DataFrame,
    fingerprints_df: DataFrame,
    repeats: RepeatConfig,
    n_passes: int,
    turn: int,
) -> DataFrame:
    """Return the matches for pass ``turn``, adding context fingerprints to unconfirmed ones."""

    def attach_fingerprints(docs: pa.Table, matches: pa.Table) -> pa.Table:
        if not len(matches):
            return _FINGERPRINTED_MATCHES_SCHEMA.empty_table()
        block = Block(docs, np.uint8)
        is_unconfirmed = ~matches["proved"].to_numpy()
        offsets = (
            matches["origin"].to_numpy() - block.base + matches["start"].to_numpy()
        )
        contexts = _get_context_fingerprints(block, offsets[is_unconfirmed], repeats)
        encoded = arrays.segments_to_binary(
            contexts, arrays.lengths_to_bounds(is_unconfirmed * contexts.shape[1])
        )
        return matches.select(list(_MATCH_FIELDS)).append_column("prints", encoded)

    def group_by_origin_block(df: DataFrame) -> GroupedData:
        with_block_df = df.withColumn("home", shiftright("origin", OFFSET_BITS))
        return with_block_df.where(col("home") % n_passes == turn).groupBy("home")

    cogrouped = group_by_origin_block(fingerprints_df).cogroup(
        group_by_origin_block(matches_df)
    )
    return cogrouped.applyInArrow(
        attach_fingerprints, from_arrow_schema(_FINGERPRINTED_MATCHES_SCHEMA)
    )


def _build_candidates(
    matches_df: DataFrame,
    fingerprints_df: DataFrame,
    skewed_blocks_df: DataFrame,
    repeats: RepeatConfig,
) -> DataFrame:
    """Filter and chain matches per source block, splitting skewed blocks into shards."""

    def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
        sharded_df = df.join(skewed_blocks_df, "block", "left").select(
            *df.columns, shard.alias("share")
        )
        return sharded_df.groupBy("block", "share")

    def chain_matches(docs: pa.Table, matches: pa.Table) -> pa.Table:
        candidates = (
            _chain_block_matches(Block(docs, np.uint8), matches, repeats)
            if len(matches)
            else ()
        )
        return pa.Table.from_pylist(list(candidates), _CANDIDATES_SCHEMA)

    sources = group_by_shard(
        fingerprints_df, explode_outer(sequence(lit(0), col("shares") - 1))
    )
    cogrouped = sources.cogroup(
        group_by_shard(matches_df, pmod(xxhash64(*DOC_KEY), "shares"))
    )
    return cogrouped.applyInArrow(chain_matches, from_arrow_schema(_CANDIDATES_SCHEMA))


def find_matches(
    positioned_df: DataFrame, repeats: RepeatConfig, staging: StagingScope
) -> DataFrame:
    """Find runs of ``length`` words at offset ``start`` that also occur earlier, at ``source``."""
    total_words = positioned_df.select(F.sum(F.length("words") / 4)).first()[0] or 1

    def match_seeds(df: DataFrame, seed_fn, n_seeds: float) -> DataFrame:
        n_passes = ceil(n_seeds / max(total_words / _TURNS, _LEAST_TURN))
        match_fn = partial(_find_block_matches, repeats)
        return map_seed_matches(
            df,
            partial(seed_fn, repeats),
            n_seeds,
            n_passes,
            match_fn,
            _MATCH_RESULTS_SCHEMA,
            staging,
        )

    results_df = match_seeds(positioned_df, _hash_all_seeds, total_words)
    ambiguous_df = results_df.where("doubtful IS NOT NULL").select(
        *positioned_df.columns, "doubtful"
    )
    if n_ambiguous := ambiguous_df.select(F.sum(F.length("doubtful") / 4)).first()[0]:
        results_df = results_df.union(
            match_seeds(
                ambiguous_df,
                _hash_wide_seeds,
                n_ambiguous * (2 * _DIAGONAL_TOLERANCE + 3),
            )
        )
    return results_df.where("source IS NOT NULL").drop("words", "doubtful")


def _hash_all_seeds(
    repeats: RepeatConfig, block: Block
) -> list[tuple[np.ndarray, np.ndarray]]:
    offsets = arrays.concat_ranges(
        block.starts, np.maximum(block.lengths - repeats.seed_words + 1, 0)
    )
    return [(block.hashes(offsets, repeats.seed_words), offsets)]


def _hash_wide_seeds(
    repeats: RepeatConfig, block: Block
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash the ambiguous seeds, the full windows they form, and seed pairs one window apart."""
    offsets = (
        arrays.flatten_bytes(block.rows["doubtful"].chunk(0))[0]
        .view(np.int32)
        .astype(np.int64)
    )
    hashes = block.hashes(offsets, repeats.seed_words)
    span = repeats.min_words - repeats.seed_words
    window_starts = offsets[_count_in_range(offsets, offsets, offsets + span) > span]
    seed_sets = [
        (hashes, offsets),
        (block.hashes(window_starts, repeats.min_words), window_starts),
    ]
    for distance in range(
        max(span - _DIAGONAL_TOLERANCE, 1), span + _DIAGONAL_TOLERANCE + 1
    ):
        left = np.flatnonzero(
            _count_in_range(offsets, offsets + distance, offsets + distance)
        )
        right = np.searchsorted(offsets, offsets[left] + distance)
        seed_sets.append(
            (
                arrays.mix64(hashes[left] * arrays.GOLDEN_RATIO_64 + hashes[right]),
                offsets[left],
            )
        )
    return seed_sets


def _count_in_range(
    offsets: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    return np.searchsorted(offsets, last, "right") - np.searchsorted(offsets, first)


def _find_block_matches(
    repeats: RepeatConfig, block: Block, partners: SeedMatches
) -> pa.Table:
    """Return a block's matches and, in the initial round, its documents with ambiguous seeds."""
    offsets, k = partners.offsets, repeats.seed_words
    is_unresolved, confirmed = _has_min_seed_density(offsets, repeats), []
    for sources in partners[1:]:
        matches = chaining.merge_seeds(
            offsets[is_unresolved], sources[is_unresolved], k
        )
        matches, starts, ends = _find_confirmed_matches(matches, repeats)
        max_ends = np.maximum.accumulate(np.append(0, ends))
        is_unresolved &= (
            offsets + k > max_ends[np.searchsorted(starts, offsets, "right")]
        )
        confirmed.append(matches)
    seed_pairs = np.tile(offsets[is_unresolved], 2), np.concatenate(
        [positions[is_unresolved] for positions in partners[1:]]
    )
    unconfirmed = chaining.merge_seeds(*seed_pairs, k)
    tables = [
        _matches_to_table(block, np.hstack(confirmed), True),
        _matches_to_table(block, unconfirmed, False),
    ]
    if "doubtful" not in block.rows.column_names:
        tables.append(_find_ambiguous_docs(block, offsets[is_unresolved], repeats))
    return pa.concat_tables(
        [_MATCH_RESULTS_SCHEMA.empty_table(), *tables], promote_options="default"
    )


def _has_min_seed_density(offsets: np.ndarray, repeats: RepeatConfig) -> np.ndarray:
    """Return a mask of the repeated seeds in regions with enough seeds to form a passage.

    Only lengths below ``2 * min_words`` are checked, because any longer passage contains a valid
    passage in that range.
    """
    is_dense = np.zeros(len(offsets), bool)
    step = ceil(repeats.min_words / 5)
    for n_words in range(repeats.min_words, 2 * repeats.min_words, step):
        min_neighbors = repeats.spared(repeats.seed_words, n_words) - 1
        widths = (
            offsets[min_neighbors:]
            - offsets[: max(len(offsets) - min_neighbors, 0)]
            + repeats.seed_words
        )
        starts = np.flatnonzero(widths < n_words + step)
        is_dense |= _coverage_mask(len(offsets), starts, starts + min_neighbors + 1)
    return is_dense


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of which of ``size`` positions any range covers. ``starts`` must be unique."""
    end_by_start = np.zeros(size, np.int64)
    end_by_start[starts] = ends
    return np.arange(size) < np.maximum.accumulate(end_by_start)


def _find_confirmed_matches(
    matches: np.ndarray, repeats: RepeatConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return matches that form a passage regardless of gap content, and passage starts and ends."""
    start, source, length = matches = matches[:, matches[2] >= 2 * repeats.seed_words]
    gaps = np.diff([start, source]) - length[:-1]
    max_gaps = (1 - repeats.min_identity) * np.minimum(
        length[1:], length[:-1]
    ) - EPSILON
    is_boundary = (gaps.min(axis=0) < 0) | (
        gaps.max(axis=0) > np.minimum(max_gaps, repeats.margin)
    )
    bounds = np.flatnonzero(
        np.concatenate([[True], is_boundary, [True]])[: len(start) + 1]
    )
    starts = start[bounds[:-1]]
    ends = (start + length)[bounds[1:] - 1]
    is_long = ends - starts >= repeats.min_words
    return (
        matches[:, is_long[arrays.bounds_to_segment_ids(bounds)]],
        starts[is_long],
        ends[is_long],
    )


def _matches_to_table(block: Block, matches: np.ndarray, proved: bool) -> pa.Table:
    offset, source, length = np.ascontiguousarray(matches)
    doc_indices = block.owners(offset)
    return pa.table(
        {
            "block": source >> OFFSET_BITS,
            **{
                name: block.rows[name].take(doc_indices)
                for name in ("origin", *DOC_KEY)
            },
            "n_words": block.lengths[doc_indices],
            "start": offset - block.starts[doc_indices],
            "source": source,
            "length": length,
            "proved": np.full(len(doc_indices), proved),
        }
    )


def _find_ambiguous_docs(
    block: Block, offsets: np.ndarray, repeats: RepeatConfig
) -> pa.Table:
    """Return documents with a window where both ends and a third of the seeds occurred earlier."""
    span = repeats.min_words - repeats.seed_words
    last = offsets + span + _DIAGONAL_TOLERANCE
    counts = _count_in_range(offsets, offsets, last)
    window_starts = np.flatnonzero(
        (3 * counts > span)
        & (_count_in_range(offsets, last - 2 * _DIAGONAL_TOLERANCE, last) > 0)
    )
    ambiguous_offsets = offsets[
        _coverage_mask(
            len(offsets), window_starts, window_starts + counts[window_starts]
        )
    ]
    bounds = np.searchsorted(
        ambiguous_offsets, np.append(block.starts, len(block.words))
    )
    docs = block.rows.append_column(
        "doubtful",
        arrays.segments_to_binary(ambiguous_offsets.astype(np.int32), bounds),
    )
    return docs.filter(np.diff(bounds) > 0)


def _get_context_fingerprints(
    block: Block, offsets: np.ndarray, repeats: RepeatConfig, band: int = 0
) -> np.ndarray:
    """Return the word fingerprints a passage could span around each offset, padded with zeros."""
    before = 2 * repeats.min_words + band
    after = 3 * repeats.min_words + band
    return sliding_window_view(np.pad(block.words, (before, after)), before + after)[
        offsets
    ]


def _could_align(
    query_contexts: np.ndarray, source_contexts: np.ndarray, repeats: RepeatConfig
) -> np.ndarray:
    """Check whether enough words around each match have an equal fingerprint on a nearby diagonal."""
    width = query_contexts.shape[1]
    anchor = 2 * repeats.min_words
    min_words = repeats.min_words
    has_match = np.zeros(query_contexts.shape, bool)
    for shift in range(source_contexts.shape[1] - width + 1):
        has_match |= query_contexts == source_contexts[:, shift : shift + width]
    match_counts = np.pad(
        np.cumsum(has_match & (query_contexts > 0), axis=1), ((0, 0), (1, 0))
    )
    prefix_scores = match_counts - repeats.min_identity * np.arange(width + 1)
    running_min = np.minimum.accumulate(prefix_scores[:, : anchor + 1], axis=1)
    ends = np.arange(anchor + 1, width + 1)
    return (
        prefix_scores[:, ends] + EPSILON
        >= running_min[:, np.minimum(ends - min_words, anchor)]
    ).any(axis=1)


def _candidate_match_mask(
    block: Block, offsets: np.ndarray, prints: pa.Array, repeats: RepeatConfig
) -> np.ndarray:
    """Return a mask of the matches at the given source offsets that could be part of a passage."""
    data, bounds = arrays.flatten_bytes(prints)
    is_candidate = np.diff(bounds) == 0
    query_contexts = data.reshape(-1, 5 * repeats.min_words)
    unconfirmed = np.flatnonzero(~is_candidate)
    source_contexts = _get_context_fingerprints(
        block, offsets[unconfirmed], repeats, repeats.most_edits(2 * repeats.min_words)
    )
    for start in range(0, len(unconfirmed), _FILTER_BATCH_SIZE):
        batch = slice(start, start + _FILTER_BATCH_SIZE)
        is_candidate[unconfirmed[batch]] = _could_align(
            query_contexts[batch], source_contexts[batch], repeats
        )
    return is_candidate


def _chain_block_matches(
    block: Block, match_table: pa.Table, repeats: RepeatConfig
) -> Iterator[dict]:
    """Chain matches per document pair and yield a candidate for each source excerpt to align."""
    match_table = match_table.sort_by(
        [("origin", "ascending"), ("source", "ascending")]
    )
    start, source, length = (
        match_table[name].to_numpy() for name in chaining.Match._fields
    )
    origin = match_table["origin"].to_numpy()
    offsets = source - block.base
    source_indices = block.owners(offsets)
    is_candidate = _candidate_match_mask(
        block, offsets, match_table["prints"].combine_chunks(), repeats
    )
    pair_bounds = np.flatnonzero(
        np.concatenate([[1], np.diff(origin) | np.diff(source_indices), [1]])
    )
    match_rows = np.column_stack(
        [start, offsets - block.starts[source_indices], length]
    )
    doc_metadata = np.column_stack(
        [match_table[name].to_numpy() for name in (*DOC_KEY, "n_words")]
    )
    source_metadata = np.column_stack(
        [*(block.rows[name].to_numpy() for name in DOC_KEY), block.lengths]
    )

    for pair_index in np.flatnonzero(
        np.logical_or.reduceat(is_candidate, pair_bounds[:-1])
    ):
        pair_slice = slice(pair_bounds[pair_index], pair_bounds[pair_index + 1])
        matches = set(map(chaining.Match._make, match_rows[pair_slice].tolist()))
        candidate_matches = set(
            map(tuple, match_rows[pair_slice][is_candidate[pair_slice]].tolist())
        )
        chains = [
            subchain
            for chain in chaining.find_best_chains(sorted(matches), repeats.gap_cost)
            for subchain in chaining.split_at_gaps(chain, repeats.max_gap)
            if not candidate_matches.isdisjoint(subchain)
        ]
        *doc_key, doc_words = doc_metadata[pair_slice.start].tolist()
        *source_key, source_words = source_metadata[
            source_indices[pair_slice.start]
        ].tolist()
        if doc_key == source_key:
            # For a self-match the full text is already available, so request a one-word placeholder.
            excerpts = [chaining.Excerpt(0, 1, chains)]
        else:
            excerpts = chaining.find_required_excerpts(
                chains, doc_words, source_words, repeats.margin
            )
        for excerpt in excerpts:
            yield dict(
                zip([*DOC_KEY, *SOURCE_KEY], doc_key + source_key), **excerpt._asdict()
            )
