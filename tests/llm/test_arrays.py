"""The routines that run inside tasks, against their plain definitions."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitwatch.llm import arrays, set_sketch
from kitwatch.llm.chaining import Match, find_best_chains
from kitwatch.llm.segments import find_maximal_segments
from tests.llm.support import split_words

no_deadline = settings(deadline=None, database=None)
_matches = st.builds(Match, st.integers(0, 50), st.integers(0, 50), st.integers(1, 9))


@no_deadline
@given(
    st.lists(st.none() | st.text("ab\x00é😀  \t\n\x0b\x1c", max_size=40), max_size=6)
)
def test_words_are_found_and_hash_alike_only_if_they_are_equal(texts):
    data, bounds = arrays.flatten_bytes(pa.array(["left out", *texts], pa.string())[1:])
    words = arrays.split_words(data, bounds)
    found = [
        data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]

    assert [found[a:b] for a, b in pairwise(words.bounds)] == [
        split_words(text) for text in texts
    ]
    assert (
        len(set(found)) == len(set(words.hashes)) == len(set(zip(found, words.hashes)))
    )


def _reference_best_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    spans = combinations(range(start, end + 1), 2)
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *_reference_best_segments(scores, start, a),
        (a, b, sum(scores[a:b])),
        *_reference_best_segments(scores, b, end),
    ]


@no_deadline
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_are_those_of_their_recursive_definition(scores):
    assert find_maximal_segments(scores) == _reference_best_segments(
        scores, 0, len(scores)
    )


def _chain_score(chain) -> float:
    gaps = [(b.start - a.end, b.source - a.source_end) for a, b in pairwise(chain)]
    if any(min(gap) < 0 for gap in gaps):
        return float("-inf")
    return sum(match.length for match in chain) - 0.25 * sum(map(sum, gaps))


@no_deadline
@given(st.sets(_matches, min_size=1, max_size=8))
def test_the_first_chain_is_the_best_of_all_subsets(matches):
    matches = sorted(matches)
    subsets = (
        s for size in range(len(matches)) for s in combinations(matches, size + 1)
    )
    chains = find_best_chains(matches, 0.25)

    assert _chain_score(chains[0]) == max(map(_chain_score, subsets))
    assert sorted(match for chain in chains for match in chain) == matches


def _build_sketches(sets: list[np.ndarray]) -> np.ndarray:
    return set_sketch.build_sketches(
        np.concatenate(sets), arrays.lengths_to_bounds(list(map(len, sets))), 160
    )


def test_the_sketch_of_a_union_is_the_merge_of_its_parts():
    first, nothing, second, both = _build_sketches(
        [np.arange(*r) for r in ([70], [0], [50, 900], [900])]
    )
    assert (set_sketch.merge_sketches(first, second) == both).all()
    assert (set_sketch.merge_sketches(first, nothing) == first).all()


@pytest.mark.parametrize(("only_first", "common"), [(10, 75), (25, 75), (45, 40)])
def test_the_joint_estimate_is_unbiased_and_dismisses_only_distant_pairs(
    only_first, common
):
    starts = 1000 * np.arange(2000)
    first = _build_sketches(
        [start + np.arange(only_first + common) for start in starts]
    )
    second = _build_sketches([start + np.arange(only_first, 100) for start in starts])
    estimate = set_sketch.JointEstimator(
        first, second, only_first + common, 100 - only_first
    )

    assert estimate.similarity().mean() == pytest.approx(common / 100, abs=0.005)
    assert estimate.similarity().std() < 0.04
    assert estimate.may_reach(0.75, 14).mean() == (common >= 75)
    # Registers behave independently, which the chance of sharing a band relies on.
    bands = (first == second).reshape(-1, 4).all(axis=1)
    assert bands.mean() == pytest.approx((common / 100) ** 4, abs=0.01)
