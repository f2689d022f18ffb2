"""Test prefix tries against a reference that enumerates every prefix. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kitwatch.llm import arrays, queries
from kitwatch.llm.prefix_trie import build_prefix_trie, with_terminal_digests
from kitwatch.llm.turn_matrices import Shard, in_order, iter_shard_nodes
from kitwatch.schemas import LONG, TEXT, build_schema
from tests.support import create_df, rows

TURNS = build_schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_trie(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[tuple(path[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts, saved_tokens = Counter(), Counter()
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[node] += not child_counts[node]
        if node:
            saved_tokens[node] += (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_tokens[node[:-1]] += saved_tokens[node]
    return sorted(
        (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
            leaf_counts[node],
            saved_tokens[node],
            sha256_hex(",".join(str(n) for n in ids if len(paths[n]) == len(node))),
        )
        for node, ids in ids_by_prefix.items()
    )


def create_turns_df(spark, paths):
    records = [
        (n, turn, *message)
        for n, path in paths.items()
        for turn, message in enumerate(path)
    ]
    return create_df(spark, TURNS, records).repartition(3)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(-20, 20),
        st.tuples(
            st.sampled_from([0, 6, 7, 15, 31]), st.lists(st.integers(1, 3), max_size=4)
        ),
        min_size=1,
    )
)
def test_shard_nodes_match_reference_across_matrix_bands(path_specs):
    paths = {
        conv_id: [2] * prefix_len + suffix
        for conv_id, (prefix_len, suffix) in path_specs.items()
    }
    lengths = np.array([len(path) + 1 for path in paths.values()])
    sizes = np.concatenate([[0, *path] for path in paths.values()])
    shard = Shard(
        np.array(list(paths)),
        arrays.lengths_to_bounds(lengths)[:-1],
        lengths,
        sizes + 1,
        sizes,
    )

    actual = [
        row
        for band in iter_shard_nodes(in_order(shard))
        for row in zip(*map(band.get, COLUMNS))
    ]
    expected = reference_trie(
        {n: [("", "x" * size) for size in path] for n, path in paths.items()}
    )
    assert sorted(actual) == [(*row[:2], row[2] or 0, *row[3:7]) for row in expected]


@pytest.mark.parametrize("shard_turns", [40, 10_000])
def test_merges_nodes_that_span_shards(spark, shard_turns):
    rng = random.Random(shard_turns)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "é😀"), ("userh", "i")]
    paths = {
        n: rng.choices(messages, [6, 2, 1, 1], k=rng.randint(0, 5))
        for n in range(-9, 150)
    }
    paths |= {n: messages[:2] for n in range(990, 1090)}
    paths |= {n: [messages[0]] * (n - 400) for n in (409, 440, 441)}
    conv_ids_df = create_df(spark, build_schema(conv_id=LONG), [(n,) for n in paths])

    trie = build_prefix_trie(
        create_turns_df(spark, paths), conv_ids_df, shard_turns=shard_turns
    )
    assert rows(with_terminal_digests(trie)) == reference_trie(paths)
    terminal_batches = [ends for ends, in rows(trie.endings, "ends")]
    assert sorted(n for ends in terminal_batches for n in ends) == sorted(paths)
    assert max(map(len, terminal_batches)) < 50


def test_handles_null_duplicate_and_tied_turns_deterministically(spark):
    long_text = "y" * 300_000
    tied_texts = sorted(["first", "second"], key=sha256_hex)
    records = [
        (1, None, None, "a"),
        (1, -5, "user", None),
        (2, 0, "", "a"),
        (2, 9, "user", ""),
    ]
    records += [
        *[(3, 0, "user", long_text)] * 2,
        (4, 0, "user", long_text),
        (None, 0, "user", "lost"),
    ]
    records += [
        (5, 1, "user", "second"),
        (5, 1, "user", "first"),
        (5, 1, "assistant", "z"),
    ]
    conflicting_columns = dict.fromkeys(
        "path sizes step steps shard depth size a.b".split(), lit("own")
    )
    turns_df = create_df(spark, TURNS, records).withColumns(conflicting_columns)

    assert rows(with_terminal_digests(build_prefix_trie(turns_df))) == reference_trie(
        {
            1: [("", "a"), ("user", "")],
            2: [("", "a"), ("user", "")],
            3: [("user", long_text)] * 2,
            4: [("user", long_text)],
            5: [("assistant", "z"), *(("user", text) for text in tied_texts)],
        }
    )
    assert with_terminal_digests(build_prefix_trie(turns_df.limit(0))).collect() == []


def test_handles_skewed_conversation_lengths_with_custom_turn_size(spark):
    long_path = [("user", str(turn % 7)) for turn in range(20_000)]
    paths = {
        1: long_path,
        2: long_path[:15_000],
        **{n: [("user", f"q{n}")] for n in range(3, 3000)},
    }
    nodes_df = build_prefix_trie(create_turns_df(spark, paths), size=lit(2)).nodes

    assert nodes_df.count() == 1 + 20_000 + 2997
    assert rows(nodes_df.filter("depth IN (0, 15000, 15001)")) == [
        (1, 0, None, 2999, 2998, 2998, 30_000),
        (1, 15_000, 1, 2, 1, 1, 2),
        (1, 15_001, 1, 1, 1, 1, 0),
    ]


def test_query_matches_reference_trie(spark, data_dir):
    paths = defaultdict(list)
    for row in (
        pq.read_table(data_dir / "sf0.01/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        paths[row["conv_id"]].append((row["role"], row["text"]))
    assert rows(
        queries.shared_prefixes(spark, str(data_dir / "sf0.01"))
    ) == reference_trie(paths)
