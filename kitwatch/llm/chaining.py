"""Word-level chaining and alignment of the matches between a text and an earlier source."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from kitwatch.llm.segments import find_maximal_segments

# An alignment extends past the ends of its chain if this many words match after a short skip.
_RESYNC_WORDS = 4
_SKIPS = sorted(
    filter(any, product(range(_RESYNC_WORDS + 1), repeat=2)),
    key=lambda skip: (max(skip), sum(skip)),
)


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in the text and ``source`` in the source."""

    start: int
    source: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source + self.length


class Passage(NamedTuple):
    start: int
    end: int
    source: int
    source_end: int
    edits: int


class Excerpt(NamedTuple):
    """The source word range ``[low, high)`` and its chains, with offsets relative to ``low``."""

    low: int
    high: int
    chains: list[list[Match]]


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(score, match index)`` entries."""

    NONE = (float("-inf"), -1)

    def __init__(self, slots: int) -> None:
        self._tree = [self.NONE] * (slots + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        slot += 1
        while slot < len(self._tree):
            self._tree[slot] = max(self._tree[slot], entry)
            slot += slot & -slot

    def best(self, slots: int) -> tuple[float, int]:
        max_entry = self.NONE
        while slots:
            max_entry = max(max_entry, self._tree[slots])
            slots &= slots - 1
        return max_entry


def merge_seeds(
    starts: np.ndarray, source_starts: np.ndarray, seed_length: int
) -> np.ndarray:
    """Merge overlapping or adjacent seeds on the same diagonal into matches.

    Returns an array with one row per ``Match`` field and one column per match, in text order.
    """
    order = np.lexsort((starts, starts - source_starts))
    starts = starts[order]
    source_starts = source_starts[order]
    is_break = (np.diff(starts - source_starts) != 0) | (np.diff(starts) > seed_length)
    is_first = np.append(True, is_break)[: len(starts)]
    is_last = np.append(is_break, True)[: len(starts)]
    matches = np.stack(
        [
            starts[is_first],
            source_starts[is_first],
            starts[is_last] + seed_length - starts[is_first],
        ]
    )
    return matches[:, np.argsort(matches[0], kind="stable")]


def find_best_chains(matches: list[Match], gap_cost: float) -> list[list[Match]]:
    """Partition sorted matches into collinear chains, highest-scoring first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    The gap penalty separates into one term for each of two neighbouring matches, so a sweep over
    the text can look up the best predecessor by its source end offset, in O(n log n) total time.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = _MaxFenwickTree(len(source_ends))
    pending = sorted(
        range(len(matches)), key=lambda index: matches[index].end, reverse=True
    )
    scores, parents = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            predecessor = matches[index]
            adjusted_score = scores[index] + gap_cost * (
                predecessor.end + predecessor.source_end
            )
            tree.offer(
                bisect_left(source_ends, predecessor.source_end),
                (adjusted_score, index),
            )
        adjusted_score, parent = tree.best(bisect_right(source_ends, match.source))
        gain = adjusted_score - gap_cost * (match.start + match.source)
        scores.append(match.length + max(gain, 0))
        parents.append(parent if gain > 0 else -1)

    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = parents[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def split_at_gaps(chain: list[Match], max_gap: int) -> Iterator[list[Match]]:
    subchain = chain[:1]
    for previous, match in zip(chain, chain[1:]):
        if (
            max(match.start - previous.end, match.source - previous.source_end)
            > max_gap
        ):
            yield subchain
            subchain = []
        subchain.append(match)
    yield subchain


def find_required_excerpts(
    chains: list[list[Match]], text_length: int, source_length: int, margin: int = 0
) -> list[Excerpt]:
    """Return disjoint excerpts in which the chains align exactly as they do in the full source.

    A skip is never longer than the match that must follow it. An alignment therefore advances at
    most twice as fast in the source as in the text, and is bounded by the ends of the text.
    Extending it further requires a ``margin`` of one word per additional edit.
    """
    source_ranges = [
        (
            max(chain[0].source - 2 * chain[0].start - margin, 0),
            min(
                chain[-1].source_end + 2 * (text_length - chain[-1].end) + margin,
                source_length,
            ),
        )
        for chain in chains
    ]
    excerpts: list[Excerpt] = []
    for low, high in sorted(source_ranges):
        if excerpts and low <= excerpts[-1].high:
            excerpts[-1] = excerpts[-1]._replace(high=max(high, excerpts[-1].high))
        else:
            excerpts.append(Excerpt(low, high, []))
    for chain, (low, _) in zip(chains, source_ranges):
        enclosing = excerpts[
            bisect_right(excerpts, low, key=lambda excerpt: excerpt.low) - 1
        ]
        enclosing.chains.append(
            [match._replace(source=match.source - enclosing.low) for match in chain]
        )
    return excerpts


def align(
    chain: list[Match], text: list[int], source: list[int], min_identity: float
) -> list[Passage]:
    """Extend a chain at both ends, align its gaps, and return its maximal-scoring passages.

    Only passages above ``min_identity`` are returned. If ``source`` is ``text`` itself, words are
    only aligned with earlier words.
    """
    first, last = chain[0], chain[-1]
    left_matches = _extend_matches(text, source, first.start - 1, first.source - 1, -1)
    matches = [
        *reversed(left_matches),
        *chain,
        *_extend_matches(text, source, last.end, last.source_end, 1),
    ]
    blocks = [
        Passage(
            matches[0].start,
            matches[0].end,
            matches[0].source,
            matches[0].source_end,
            0,
        )
    ]
    for left, right in zip(matches, matches[1:]):
        gap_len = min(right.start - left.end, right.source - left.source_end)
        prefix_len = _count_matching_words(
            text, source, left.end, left.source_end, 1, gap_len
        )
        suffix_len = _count_matching_words(
            text, source, right.start - 1, right.source - 1, -1, gap_len - prefix_len
        )
        text_lo = left.end + prefix_len
        text_hi = right.start - suffix_len
        src_lo = left.source_end + prefix_len
        src_hi = right.source - suffix_len
        blocks[-1] = blocks[-1]._replace(end=text_lo, source_end=src_lo)
        blocks.append(
            Passage(
                text_lo,
                text_hi,
                src_lo,
                src_hi,
                edit_distance(text[text_lo:text_hi], source[src_lo:src_hi]),
            )
        )
        blocks.append(Passage(text_hi, right.end, src_hi, right.source_end, 0))
    scores = [
        (1 - min_identity) * (block.end - block.start) - block.edits for block in blocks
    ]
    return [
        blocks[start]._replace(
            end=blocks[end - 1].end,
            source_end=blocks[end - 1].source_end,
            edits=sum(block.edits for block in blocks[start:end]),
        )
        for start, end, _ in find_maximal_segments(scores)
    ]


def iter_passage_extensions(
    core: Passage, text: list[int], source: list[int], max_edits: int
) -> Iterator[Passage]:
    """Yield ``core`` and its longest extensions with up to ``max_edits`` edits on each side.

    Each passage starts and ends on a matching word, but needs no run of matches between edits.
    """
    left_extensions = _find_furthest_reach(
        text, source, core.start - 1, core.source - 1, -1, max_edits
    )
    right_extensions = _find_furthest_reach(
        text, source, core.end, core.source_end, 1, max_edits
    )
    for (text_left, src_left, left_edits), (
        text_right,
        src_right,
        right_edits,
    ) in product(left_extensions, right_extensions):
        edits = left_edits + core.edits + right_edits
        yield Passage(
            core.start - text_left,
            core.end + text_right,
            core.source - src_left,
            core.source_end + src_right,
            edits,
        )


def edit_distance(first: list[int], second: list[int]) -> int:
    row = list(range(len(second) + 1))
    for word in first:
        prev_row, row = row, [row[0] + 1]
        for diagonal, up, other_word in zip(prev_row, prev_row[1:], second):
            row.append(min(diagonal + (word != other_word), up + 1, row[-1] + 1))
    return row[-1]


def _count_matching_words(
    text: list[int], source: list[int], x: int, y: int, step: int, limit: int
) -> int:
    """Count consecutive matching words from ``text[x]`` and ``source[y]`` in direction ``step``."""
    limit = (
        min(limit, len(text) - x, len(source) - y)
        if step > 0
        else min(limit, x + 1, y + 1)
    )
    count = 0
    while count < limit and text[x] == source[y]:
        count, x, y = count + 1, x + step, y + step
    return count


def _find_furthest_reach(
    text: list[int], source: list[int], x: int, y: int, step: int, max_edits: int
) -> list[tuple[int, int, int]]:
    """Return ``(text words, source words, edits)`` to the furthest match as the edit count grows.

    Only the furthest point of each diagonal is carried from one edit to the next (Ukkonen 1985).
    """
    text_limit, source_limit = (
        (len(text) - x, len(source) - y) if step > 0 else (x + 1, y + 1)
    )
    extensions, frontier = [(0, 0, 0)], {0: 0}
    for edits in range(max_edits + 1):
        best, next_frontier = extensions[-1], {}
        for diag, offset in frontier.items():
            i = x + step * offset
            j = y + step * (offset + diag)
            if source is text and j >= i:
                continue
            if (
                offset < text_limit
                and offset + diag < source_limit
                and text[i] == source[j]
            ):
                offset += _count_matching_words(text, source, i, j, step, text_limit)
                if offset > best[0]:
                    best = offset, offset + diag, edits
            for next_diag, next_offset in (
                (diag, offset + 1),
                (diag - 1, offset + 1),
                (diag + 1, offset),
            ):
                if (
                    next_frontier.get(next_diag, -1) < next_offset <= text_limit
                    and next_offset + next_diag <= source_limit
                ):
                    next_frontier[next_diag] = next_offset
        if best is not extensions[-1]:
            extensions.append(best)
        frontier = next_frontier
    return extensions


def _extend_matches(
    text: list[int], source: list[int], x: int, y: int, step: int
) -> list[Match]:
    """Return the matches found by extending outwards from ``x`` and ``y`` across small edits."""
    matches = []
    while True:
        length = _count_matching_words(text, source, x, y, step, len(text))
        start_offset = length - 1 if step < 0 else 0
        matches.append(Match(x - start_offset, y - start_offset, length))
        for text_skip, source_skip in _SKIPS:
            i = x + step * (length + text_skip)
            j = y + step * (length + source_skip)
            is_allowed = source is not text or j < i
            if (
                is_allowed
                and _count_matching_words(text, source, i, j, step, _RESYNC_WORDS)
                == _RESYNC_WORDS
            ):
                x, y = i, j
                break
        else:
            return matches
