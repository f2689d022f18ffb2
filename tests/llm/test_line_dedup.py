"""Tests for the suffix array and line deduplication, checked against brute-force Python references."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest

from kitwatch.llm import queries
from kitwatch.llm.line_dedup import remove_repeated_runs, find_repeated_runs
from kitwatch.llm.suffix_arrays import build_suffix_array
from kitwatch.runtime import StagingScope
from kitwatch.schemas import INT, LONG, build_schema
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, rows


def _sequences(symbols: list) -> list[list]:
    rng = random.Random(4)
    long_seq = rng.choices(symbols, k=40)
    short_seqs = [rng.choices(symbols, k=rng.randint(1, 12)) for _ in range(25)]
    return [
        *short_seqs,
        long_seq,
        long_seq[3:30] + long_seq[:9],
        long_seq,
        long_seq[:16],
        symbols[:1] * 21,
        *short_seqs[:1] * 12,
    ]


def test_suffix_array_and_lcp_match_sorted_suffixes(spark, uncoalesced):
    sequences = _sequences([-5, 0, 2**62])
    suffixes = sorted(
        (s[pos:], doc, pos) for doc, s in enumerate(sequences) for pos in range(len(s))
    )
    schema = build_schema(
        doc=LONG, digest=LONG, position=INT, symbol=LONG, remaining=INT
    )
    symbols_df = create_df(
        spark, schema, [(doc, 0, pos, s[0], len(s)) for s, doc, pos in suffixes]
    )
    with StagingScope(spark) as staging:
        actual = rows(
            build_suffix_array(symbols_df, staging), "rank", "doc", "position", "lcp"
        )

    previous_suffixes = [[], *(suffix for suffix, *_ in suffixes)]
    pairs = zip(suffixes, previous_suffixes)
    expected = [
        (doc, pos, len(commonprefix([current, previous])))
        for (current, doc, pos), previous in pairs
    ]
    assert [row[1:] for row in actual] == expected


@pytest.mark.parametrize(
    ("lines", "min_lines", "min_chars"),
    [(["a", "bb", "a longer line"], 2, 18), (["a" * 9, "b" * 24, "c" * 49], 1, 50)],
)
def test_repeated_runs_match_brute_force_search(
    spark, uncoalesced, lines, min_lines, min_chars
):
    texts = _sequences(lines)[:-3]
    texts[3][1:1] = ["a line that occurs only once"]
    suffixes = [
        (doc, pos, s[pos:]) for doc, s in enumerate(texts) for pos in range(len(s))
    ]
    expected, last_run_end = [], Counter()
    for index, (doc, pos, suffix) in enumerate(suffixes):
        line_counts = range(min_lines, len(suffix) + 1)
        valid_counts = (
            n for n in line_counts if len("\n".join(suffix[:n])) + 1 >= min_chars
        )
        min_run = next(valid_counts, 0)
        sources = [
            other
            for other in suffixes[:index]
            if min_run and other[2][:min_run] == suffix[:min_run]
        ]
        if (
            sources
            and pos + (length := len(commonprefix([suffix, sources[0][2]])))
            > last_run_end[doc]
        ):
            last_run_end[doc] = pos + length
            expected.append((doc, pos, length, *sources[0][:2]))

    docs_df = create_documents_df(
        spark, [(doc, "\n".join(lines)) for doc, lines in enumerate(texts)]
    )
    assert (
        rows(find_repeated_runs(docs_df, min_lines=min_lines, min_chars=min_chars))
        == expected
    )


def test_deduplicated_lines_query_keeps_first_occurrence_of_each_long_line(
    spark, data_dir
):
    def get_long_lines(docs: list[tuple]) -> list[tuple]:
        lines = (
            (line.strip(), doc_id)
            for doc_id, text, *_ in docs
            for line in text.split("\n")
        )
        return sorted(entry for entry in lines if len(entry[0]) >= 50)

    table = pq.read_table(
        data_dir / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    )
    input_lines = get_long_lines(list(zip(*table.to_pydict().values())))
    output_rows = queries.deduplicated_lines(spark, str(data_dir / "sf0.001")).collect()
    assert len(output_rows) == len(table)
    assert (
        get_long_lines(output_rows)
        == sorted(dict(reversed(input_lines)).items())
        != input_lines
    )


def test_removes_later_duplicates_and_preserves_other_content(spark, without_python):
    a, b, c, d = (generate_text(seed, 8) for seed in range(4))
    cases = [
        (1, f"{a}\n{b}\n{c}\n", f"{a}\n{b}\n{c}\n"),
        (2, f"\nnew\n\n {a}\r\n\n{b}\nend", "\nnew\n\nend"),
        (3, f"{a}\n{b}\n{c}", ""),
        (3, f"{a}\n{b}\n{c}", ""),
        (4, f"{a}\nother\n{c}\n-\n-", f"{a}\nother\n-\n-"),
        (5, f"-\n-\n{d}\n{d}\n{d}\n{d}", f"-\n-\n{d}"),
        (None, f"{b}\n{c}\nlast", "last"),
    ]
    result_df = remove_repeated_runs(
        create_documents_df(spark, [*(case[:2] for case in cases), *EDGE_CASE_ROWS])
    )
    actual = result_df.collect()

    expected = [*(case[::2] for case in cases), *(row[:2] for row in EDGE_CASE_ROWS)]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert_columns_untouched(result_df, actual)


def test_single_line_is_deduplicated_if_it_meets_min_chars(spark):
    long_line = generate_text("one line", 2000)
    at_threshold = "x" * 49
    below_threshold = "y" * 48
    cases = [
        (1, long_line, long_line),
        (2, long_line, ""),
        (3, f"before\n{long_line}\nafter", "before\nafter"),
        (
            4,
            f"{at_threshold}\none\n{below_threshold}",
            f"{at_threshold}\none\n{below_threshold}",
        ),
        (5, f"{at_threshold}\ntwo\n{below_threshold}", f"two\n{below_threshold}"),
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases])
    assert rows(remove_repeated_runs(docs_df), "doc_id", "text") == [
        case[::2] for case in cases
    ]


def test_min_words_applies_only_to_documents_with_removed_lines(spark):
    shared = generate_text("shared", 30)
    cases = [
        (1, shared, shared),
        (2, shared, ...),
        (3, f"one\u00a0word two\n{shared}\n \t", ...),
        (4, f" one\x0btwo\n{shared}\n😀", " one\x0btwo\n😀"),
        (5, "short", "short"),
        (6, "", ""),
        (7, None, None),
    ]
    result_df = remove_repeated_runs(
        create_documents_df(spark, [case[:2] for case in cases]), min_words=3
    )
    assert rows(result_df, "doc_id", "text") == [
        case[::2] for case in cases if case[2] is not ...
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(create_documents_df(spark, [])).collect() == []
