"""Build the prefix trie for one shard of conversations from their sorted matrix of turn ids.

Each conversation is a zero-padded row of ids, with the root in column 0. Once the rows are sorted,
a node's members are a contiguous run of rows that starts where any column up to its depth changes.

The matrix is split into column bands, and each band holds only the rows long enough to reach it.
This avoids padding every conversation to the length of the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kitwatch.llm import arrays

_NARROWEST, _WIDEST = 8, 512


class Shard(NamedTuple):
    """Conversations as slices (``starts``, ``lengths``) of flat 1-based ``turn_ids`` and ``sizes``."""

    conv_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    turn_ids: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> Shard:
        return Shard(*(column[rows] for column in self[:3]), self.turn_ids, self.sizes)


class _Band(NamedTuple):
    rows: np.ndarray
    depths: np.ndarray

    def matrix(self, shard: Shard, values: np.ndarray) -> np.ndarray:
        """Gather per-turn ``values`` into this band's matrix, zero-padded past each conversation's end."""
        cells = values.take(shard.starts[self.rows, None] + self.depths, mode="clip")
        return np.where(self.depths < shard.lengths[self.rows, None], cells, 0)


def in_order(shard: Shard) -> Shard:
    """Sort conversations lexicographically by turn ids, breaking ties by conversation id."""
    rank = np.argsort(np.argsort(shard.conv_ids)) - len(shard.conv_ids)
    for band in reversed(_build_bands(shard.lengths)):
        order = np.lexsort(
            [rank[band.rows], *band.matrix(shard, shard.turn_ids).T[::-1]]
        )
        rank[band.rows[order]] = np.arange(len(order))
    return shard.take(np.argsort(rank))


def iter_shard_nodes(shard: Shard) -> Iterator[dict[str, np.ndarray]]:
    """Yield the trie nodes of a shard sorted by :func:`in_order`, one band at a time.

    A node's members are the ``n_convs`` rows starting at ``first_row``, of which the first
    ``n_ends`` end at that node. Counts sum each member's contribution relative to the previous row.
    """
    bands = _build_bands(shard.lengths)
    prefix_lengths = _compute_common_prefix_lengths(shard, bands)
    # A row adds a leaf if it diverges before the end of the previous row instead of extending it.
    diverges = prefix_lengths < np.roll(shard.lengths, 1)
    cumulative_sizes = arrays.lengths_to_bounds(shard.sizes)
    parent_ids = np.zeros_like(shard.conv_ids)
    for band in bands:
        rows, depths = band
        remaining = shard.lengths[rows, None] - depths
        in_prefix = depths < prefix_lengths[rows, None]
        node_starts = np.flatnonzero(~in_prefix.T)
        counts = np.diff(node_starts, append=in_prefix.size)

        def reduce_by_node(ufunc: np.ufunc, cells: np.ndarray) -> np.ndarray:
            by_depth = np.broadcast_to(cells, in_prefix.shape).T.ravel()
            return ufunc.reduceat(by_depth, node_starts, dtype=np.int64)

        min_conv_ids = reduce_by_node(np.minimum, shard.conv_ids[rows, None])
        cell_parent_ids = np.concatenate(
            [parent_ids[rows], np.repeat(min_conv_ids, counts)]
        )
        parent_ids[rows] = cell_parent_ids[-len(rows) :]
        shared_tokens = cumulative_sizes[
            shard.starts[rows] + prefix_lengths[rows], None
        ] - band.matrix(shard, cumulative_sizes)
        nodes = {
            "first_row": rows[node_starts % len(rows)],
            "conv_id": min_conv_ids,
            "depth": depths[node_starts // len(rows)],
            "parent_conv_id": cell_parent_ids[node_starts],
            "n_convs": counts,
            "n_children": reduce_by_node(
                np.add, (remaining > 1) & (depths + 1 >= prefix_lengths[rows, None])
            ),
            "n_leaves": reduce_by_node(np.add, ~in_prefix | diverges[rows, None]),
            "saved_tokens": reduce_by_node(np.add, in_prefix * shared_tokens),
            "size": reduce_by_node(np.maximum, band.matrix(shard, shard.sizes)),
            "n_ends": reduce_by_node(np.add, remaining == 1),
        }
        is_turn = remaining.T.ravel()[node_starts] > 0
        yield {name: column[is_turn] for name, column in nodes.items()}


def _compute_common_prefix_lengths(shard: Shard, bands: list[_Band]) -> np.ndarray:
    """Return the length of each row's longest common prefix with the previous row."""
    prefix_lengths = np.zeros_like(shard.lengths)
    for band in bands:
        ids = band.matrix(shard, shard.turn_ids)
        changed = (ids != np.roll(ids, 1, axis=0)) | (ids == 0)
        changed[:, 0] |= (np.diff(band.rows, prepend=-2) > 1) | (
            prefix_lengths[band.rows] < band.depths[0]
        )
        is_node_start = np.logical_or.accumulate(changed, axis=1)
        prefix_lengths[band.rows] += (~is_node_start).sum(axis=1)
    return prefix_lengths


def _build_bands(lengths: np.ndarray) -> list[_Band]:
    """Build bands of doubling width, so padding after the first band never exceeds the turn count."""
    bands = []
    rows = np.arange(len(lengths))
    depth = 0
    while len(rows):
        end = min(depth + int(np.clip(depth, _NARROWEST, _WIDEST)), lengths[rows].max())
        bands.append(_Band(rows, np.arange(depth, end)))
        rows, depth = rows[lengths[rows] > end], end
    return bands
