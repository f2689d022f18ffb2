"""Test quality metrics against a reference implementation, and filtering on a handcrafted corpus."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq

from kitwatch.llm import queries
from kitwatch.llm.quality import QualityRules, assess_documents, filter_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    create_documents_df,
    generate_text,
    split_words,
)


def _reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_metrics_match_reference(spark):
    repeated_phrase = generate_text("refrain", 15)
    texts = [
        *(
            f"{repeated_phrase} {generate_text(n, n)} {repeated_phrase}"
            for n in (69, 70)
        ),
        *(generate_text(n, n) for n in (19, 20)),
        "la " * 30,
        "a <b> 50% #1\n\n \n \na <b> 50% #1\nA <b> 50% #1\na <b> 50% #1\r",
    ]
    records = [*enumerate(texts), *EDGE_CASE_ROWS]
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_df = assess_documents(create_documents_df(spark, records)).select(
        "doc_id", *metric_columns, "base_failed"
    )
    expected = [(record[0], *_reference_metrics(record[1])) for record in records]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_removes_boilerplate_per_host_and_drops_documents_with_too_little_left(spark):
    bodies = {n: generate_text(n, 25) for n in range(60)}
    footer = generate_text("footer", 80)
    cases = [
        # A line shared by four documents of one host, ignoring case, whitespace and digit values.
        (1, f"Page 1 of the Café\n{bodies[1]}", "a", bodies[1]),
        (2, f"{bodies[2]}\n\n  page 7 of  THE CAFÉ\r\nend", "a", f"{bodies[2]}\n\nend"),
        (3, f"Page 3 of the Café\n{bodies[3]}\nPage 4 of the Café", "a", bodies[3]),
        (4, f"Page 1 of the Café\n{generate_text(4, 19)}", "a", None),
        # On other hosts, the same line does not exceed the document count or share threshold.
        *((n, f"Page 1 of the Café\n{bodies[n]}", "b", ...) for n in (5, 6, 7)),
        *(
            (n, f"Page 1 of the Café\n{bodies[n]}", "large", ...)
            for n in (8, 9, 10, 11)
        ),
        *((n, bodies[n], "large", ...) for n in range(12, 30)),
        # Documents that are mostly boilerplate, with a null host.
        *((n, f"{bodies[n]}\n{footer}", None, None) for n in (30, 31, 32, 33)),
        # Exact duplicates count as one document.
        *((n, bodies[40], "a", ...) for n in range(40, 48)),
        *(
            (*row, ... if len(split_words(row[1])) >= 20 else None)
            for row in EDGE_CASE_ROWS
        ),
    ]
    rules = QualityRules(max_line_documents=3, max_line_share=0.2)
    result_df = filter_documents(
        create_documents_df(spark, [case[:3] for case in cases]), rules
    )
    actual = result_df.collect()

    expected = [
        (n, text if remaining is ... else remaining)
        for n, text, _, remaining in cases
        if remaining
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert_columns_untouched(result_df, actual)


def test_query_verdicts_match_reference(spark, data_dir):
    def normalize_lines(text: str) -> list[tuple[str, ...]]:
        normalized = re.sub("[0-9]", "0", text.lower())
        return list(
            filter(None, (tuple(split_words(line)) for line in normalized.split("\n")))
        )

    docs = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    distinct_docs = {(doc["source"], doc["text"]) for doc in docs}
    docs_per_host = Counter(host for host, _ in distinct_docs)
    line_counts = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in set(normalize_lines(text))
    )
    expected = {}
    for doc in docs:
        host, (n_words, *_, failed) = doc["source"], _reference_metrics(doc["text"])
        threshold = max(5, 0.01 * docs_per_host[host])
        n_removed = sum(
            len(line)
            for line in normalize_lines(doc["text"])
            if line_counts[host, line] > threshold
        )
        too_little_left = n_words - n_removed < 20 or 100 * n_removed > 70 * n_words
        expected[doc["doc_id"]] = (
            *_reference_metrics(doc["text"]),
            not failed and not too_little_left,
            n_removed,
        )

    actual = queries.quality_verdicts(spark, str(data_dir / "sf0.01")).collect()
    assert {row[0]: row[1:] for row in actual} == expected
    assert any(row.removed_words for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert filter_documents(create_documents_df(spark, [])).collect() == []
