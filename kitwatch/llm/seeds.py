"""Assign global word positions and find the first and previous occurrence of each seed.

Documents are sorted by key and grouped into *blocks*, so a single integer *position* both identifies
a word and gives its order in the corpus. A *seed* is a hash of the n-gram starting at a position.
Seeds are shuffled as eight-byte entries, packed by block and hash range. Only the first and last
occurrence of a seed in each block are shuffled, so frequent seeds cannot overload a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from kitwatch.llm import arrays
from kitwatch.llm.documents import DOC_KEY
from kitwatch.runtime import StagingScope

# A position is a bit-packed (partition, block, offset). A slot is a bit-packed (position, seed kind).
OFFSET_BITS = 27
_BLOCK_BITS, _KIND_BITS = 14, 3
_SLOT_BITS = OFFSET_BITS + _KIND_BITS

_BLOCK_BYTES = 1 << 21
# Approximate upper bound on the number of seeds per hash range.
_SEEDS_PER_RANGE = 1 << 20
_MIN_RANGES = 32

# Hashes and positions compress poorly without entropy coding, which the default codec lacks.
CODEC = "zstd"

_BLOCK_SCHEMA = "block long, origin long, doc long, digest long, words binary"
_MATCH_SCHEMA = "block long, slots binary, firsts binary, steps binary"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Block:
    """Some or all documents of a block, with ``words`` indexed by offset and zero-filled gaps."""

    def __init__(self, rows: pa.Table, dtype: type = np.uint32) -> None:
        self.rows = rows.sort_by("origin").combine_chunks()
        self.base = self.rows["block"][0].as_py() << OFFSET_BITS
        data, bounds = arrays.flatten_bytes(self.rows["words"].chunk(0))
        self.starts = self.rows["origin"].to_numpy() - self.base
        self.lengths = np.diff(bounds) // np.dtype(dtype).itemsize
        self.words = np.zeros(self.starts[-1] + self.lengths[-1], dtype)
        self.words[arrays.concat_ranges(self.starts, self.lengths)] = data.view(dtype)

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each offset."""
        return np.searchsorted(self.starts, offsets, "right") - 1

    def hashes(self, offsets: np.ndarray, width: int) -> np.ndarray:
        """Return the hash of the ``width`` words starting at each offset."""
        ngram_hashes = np.zeros(len(offsets), np.uint64)
        for i in range(width):
            ngram_hashes *= arrays.GOLDEN_RATIO_64
            ngram_hashes += self.words[i:][offsets]
        return arrays.mix64(ngram_hashes)


class SeedMatches(NamedTuple):
    """Sorted offsets of a block's repeated seeds, with their first and previous corpus positions."""

    offsets: np.ndarray
    first: np.ndarray
    previous: np.ndarray


# Returns the hashes and offsets of a block's seeds, one pair per seed kind (at most eight).
SeedFunction = Callable[[Block], list[tuple[np.ndarray, np.ndarray]]]


def assign_word_positions(keyed_docs: DataFrame, gap: int) -> DataFrame:
    """Return each document's ``block``, start position (``origin``) and hashed ``words``.

    Each document is followed by ``gap`` positions of padding.
    """
    return keyed_docs.orderBy(DOC_KEY).mapInArrow(
        partial(_assign_blocks, gap), _BLOCK_SCHEMA
    )


def map_seed_matches(
    positioned_docs: DataFrame,
    seeding: SeedFunction,
    num_seeds: int,
    turns: int,
    map_func: Callable[[Block, SeedMatches], pa.Table],
    schema: pa.Schema,
    staging: StagingScope,
) -> DataFrame:
    """Apply ``map_func`` to each block and its seed matches.

    ``num_seeds`` is the estimated total seed count. Hash ranges, and then blocks, are processed in
    ``turns`` passes to limit peak disk usage.
    """
    ranges = turns * max(_MIN_RANGES, ceil(num_seeds / turns / _SEEDS_PER_RANGE))

    def find_matches(turn: int) -> DataFrame:
        packs = positioned_docs.mapInArrow(
            partial(_pack_seeds, seeding, ranges, turns, turn),
            "range long, block long, entries binary",
        )
        return packs.groupBy("range").applyInArrow(_match_seeds, _MATCH_SCHEMA)

    def process_block(rows: pa.Table, matches: pa.Table) -> pa.Table:
        block = Block(rows)
        return map_func(block, _resolve_seed_matches(block, seeding, matches))

    def map_blocks(matches: DataFrame, turn: int) -> DataFrame:
        pass_docs, pass_matches = (
            df.where(col("block") % turns == turn) for df in (positioned_docs, matches)
        )
        cogrouped = pass_docs.groupBy("block").cogroup(pass_matches.groupBy("block"))
        return cogrouped.applyInArrow(process_block, from_arrow_schema(schema))

    with StagingScope(positioned_docs.sparkSession, CODEC) as match_staging:
        matches = reduce(
            DataFrame.union,
            [match_staging.stage(find_matches(turn)) for turn in range(turns)],
        )
        return reduce(
            DataFrame.union,
            [staging.stage(map_blocks(matches, n)) for n in range(turns)],
        )


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def _assign_blocks(gap: int, batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    last_key = None
    for batch_index, batch in enumerate(
        arrays.rebatch_by_text_size(batches, _BLOCK_BYTES)
    ):
        keys = np.column_stack([batch[key].to_numpy() for key in DOC_KEY])
        is_new_key = np.append(
            keys[0].tolist() != last_key, (keys[1:] != keys[:-1]).any(axis=1)
        )
        batch, last_key = batch.filter(is_new_key), keys[-1].tolist()
        words = arrays.split_words(*arrays.flatten_bytes(pc.ascii_lower(batch["text"])))
        offsets = words.bounds + gap * np.arange(len(words.bounds))
        if batch_index >> _BLOCK_BITS or offsets[-1] >> OFFSET_BITS:
            raise ValueError(
                "a partition has over 32 GB of text, or a text over 130 million words"
            )
        # Stagger block ids so that the partitions' first blocks are spread across passes.
        block_id = (
            TaskContext.get().partitionId() * ((1 << _BLOCK_BITS) + 1) + batch_index
        )
        hashes = np.maximum(words.hashes.astype(np.uint32), 1)
        yield pa.record_batch(
            {
                "block": np.full(len(batch), block_id),
                "origin": (block_id << OFFSET_BITS) + offsets[:-1],
                **{key: batch[key] for key in DOC_KEY},
                "words": arrays.segments_to_binary(hashes, words.bounds),
            }
        )


def _build_seed_entries(
    block: Block, seeding: SeedFunction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's high hash bits and an entry packing the remaining bits with its slot."""
    seeds_by_kind = seeding(block)
    hashes = np.concatenate([kind_hashes for kind_hashes, _ in seeds_by_kind])
    slots = np.concatenate(
        [
            (offsets << _KIND_BITS) + kind
            for kind, (_, offsets) in enumerate(seeds_by_kind)
        ]
    )
    high_bits = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)
    return high_bits, (hashes.view(np.int64) << _SLOT_BITS) + slots


def _extract_slots(entries: np.ndarray) -> np.ndarray:
    return entries & ((1 << _SLOT_BITS) - 1)


def _find_run_bounds(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(np.diff(values, prepend=~values[:1])), len(values))


def _unpack_column(column: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    return arrays.flatten_bytes(column.combine_chunks())[0].view(dtype)


def _pack_seeds(
    seeding: SeedFunction, ranges: int, turns: int, turn: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for rows in arrays.groups(batches, ["block"]):
        high_bits, entries = _build_seed_entries(Block(pa.table(rows)), seeding)
        selected = np.flatnonzero(high_bits % turns == turn)
        selected = selected[np.argsort(entries[selected])]
        is_same_hash = (np.diff(high_bits[selected]) == 0) & (
            np.diff(entries[selected] >> _SLOT_BITS) == 0
        )
        selected = np.delete(
            selected, np.flatnonzero(is_same_hash[1:] & is_same_hash[:-1]) + 1
        )
        range_ids = (high_bits[selected] % ranges).astype(np.min_scalar_type(ranges))
        order = np.argsort(range_ids, kind="stable")
        bounds = _find_run_bounds(range_ids[order])
        yield pa.record_batch(
            {
                "range": range_ids[order[bounds[:-1]]].astype(np.int64),
                "block": np.full(len(bounds) - 1, rows["block"][0].as_py()),
                "entries": arrays.segments_to_binary(entries[selected[order]], bounds),
            }
        )


def _match_seeds(packs: pa.Table) -> pa.Table:
    """Find the cross-block seed matches in one hash range.

    For a seed's first occurrence in each block, return the delta-encoded slots of its first and
    previous occurrences in the corpus. Seeds that appear in no earlier block are omitted.
    """
    packs = packs.sort_by("block")
    entries = _unpack_column(packs["entries"])
    pack_sizes = pc.binary_length(packs["entries"]).to_numpy() // 8
    slots = np.repeat(
        packs["block"].to_numpy() << _SLOT_BITS, pack_sizes
    ) + _extract_slots(entries)
    duplicates = np.flatnonzero(arrays.is_duplicated(entries >> _SLOT_BITS))
    duplicates = duplicates[np.argsort(slots[duplicates])]
    sorted_entries = np.sort(
        entries[duplicates]
        - _extract_slots(entries[duplicates])
        + np.arange(len(duplicates))
    )
    slots = slots[duplicates[_extract_slots(sorted_entries)]]
    bounds = _find_run_bounds(sorted_entries >> _SLOT_BITS)
    first = np.repeat(slots[bounds[:-1]], np.diff(bounds))
    previous = np.roll(slots, 1)
    matched = np.flatnonzero(
        (first < slots) & (previous >> _SLOT_BITS != slots >> _SLOT_BITS)
    )
    matched = matched[np.argsort(slots[matched])]
    bounds = _find_run_bounds(slots[matched] >> _SLOT_BITS)
    return pa.table(
        {
            "block": slots[matched[bounds[:-1]]] >> _SLOT_BITS,
            "slots": arrays.segments_to_binary(
                _extract_slots(slots[matched]).astype(np.int32), bounds
            ),
            "firsts": arrays.segments_to_binary(
                slots[matched] - first[matched], bounds
            ),
            "steps": arrays.segments_to_binary(
                previous[matched] - first[matched], bounds
            ),
        }
    )


def _resolve_seed_matches(
    block: Block, seeding: SeedFunction, matches: pa.Table
) -> SeedMatches:
    entries = np.sort(_build_seed_entries(block, seeding)[1])
    local_slots = _extract_slots(entries)
    bounds = _find_run_bounds(entries >> _SLOT_BITS)
    first = local_slots + (block.base << _KIND_BITS)
    previous = np.roll(first, 1)
    previous[bounds[:-1]] = first[bounds[:-1]]

    slot_to_index = np.empty(len(block.words) << _KIND_BITS, np.int32)
    slot_to_index[local_slots] = np.arange(len(local_slots))
    matched = slot_to_index[_unpack_column(matches["slots"], np.int32)]
    first[matched] -= _unpack_column(matches["firsts"])
    previous[matched] = first[matched] + _unpack_column(matches["steps"])
    first = np.repeat(first[bounds[:-1]], np.diff(bounds))

    offsets, first, previous = (
        slots >> _KIND_BITS for slots in (local_slots, first, previous)
    )
    repeated = np.flatnonzero(previous < block.base + offsets)
    repeated = repeated[np.argsort(offsets[repeated])]
    return SeedMatches(offsets[repeated], first[repeated], previous[repeated])
