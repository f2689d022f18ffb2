"""Test repeated passage detection against planted copies and a brute-force 50-word window scan."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from kitwatch.llm import leads, queries
from kitwatch.llm.chaining import edit_distance
from kitwatch.llm.documents import key_columns
from kitwatch.llm.leads import RepeatConfig, find_matches
from kitwatch.llm.passages import remove_repeated_passages, find_repeated_passages
from kitwatch.llm.seeds import assign_word_positions
from kitwatch.runtime import StagingScope
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)


def _generate_unique_text(name: object, num_words: int = 12) -> str:
    return " ".join(f"own{name}w{n}" for n in range(num_words))


def test_detects_all_passage_copies_without_false_positives(spark):
    rng = random.Random(10)
    shared = [
        generate_text(("shared", n), words)
        for n, words in enumerate([50, 51, 60, 80, 150, 30])
    ]
    texts = [
        f"{_generate_unique_text(n)} {passage} {_generate_unique_text((n,))}"
        for n, passage in enumerate(shared)
    ]
    for n in range(len(shared), 120):
        passages = (
            [shared[0]] if n % 3 == 0 else rng.choices(shared, k=rng.randrange(3))
        )
        parts = [
            f"{replace_random_words(p, n, rng.choice([0, 0, 2]))} {generate_text((n, p), 9)}"
            for p in passages
        ]
        texts.append(" ".join([_generate_unique_text(n), *parts]))

    covered = defaultdict(set)
    for row in find_repeated_passages(
        create_documents_df(spark, enumerate(texts))
    ).collect():
        copy = split_words(texts[row.doc_id][row.start : row.end])
        source = split_words(texts[row.source_id][row.source_start : row.source_end])
        assert (row.source_id, row.source_start) < (row.doc_id, row.start)
        assert len(copy) == row.words >= 50
        assert edit_distance(copy, source) <= row.edits <= 0.2 * row.words
        covered[row.doc_id].update(range(row.first_word, row.first_word + row.words))

    # Two copies may share a few words after a passage by chance. Only those words may be missed.
    seen, repeated, uncovered = set(), set(), set()
    for doc_id, words in enumerate(map(split_words, texts)):
        for i in range(len(words) - 49):
            window, positions = " ".join(words[i : i + 50]), set(range(i, i + 50))
            if window in seen:
                assert positions <= covered[doc_id] or not any(
                    window in p for p in shared
                )
                repeated |= {(doc_id, pos) for pos in positions}
                uncovered |= {(doc_id, pos) for pos in positions - covered[doc_id]}
            seen.add(window)
    assert len(uncovered) < 0.002 * len(repeated)


def test_no_duplicate_window_remains_despite_earlier_partial_copies(spark):
    rng, texts = random.Random(3), []
    for topic in range(40):
        words = generate_text(("topic", topic), 70).split()
        for copy, length in enumerate([35, 45, 49, 49, 50, 52, 55, 55, 60]):
            start = rng.randrange(len(words) - length + 1)
            part = f"{_generate_unique_text((topic, copy), 3)} {' '.join(words[start : start + length])}"
            texts.append(
                f"{texts.pop()} {part}" if copy and rng.random() < 0.3 else part
            )

    removed = defaultdict(set)
    intact_counts = Counter()
    for row in find_repeated_passages(
        create_documents_df(spark, enumerate(texts))
    ).collect():
        copy = split_words(texts[row.doc_id][row.start : row.end])
        source = split_words(texts[row.source_id][row.source_start : row.source_end])
        assert (row.source_id, row.source_start) < (row.doc_id, row.start)
        assert len(copy) == row.words >= 50 and edit_distance(copy, source) <= row.edits
        removed[row.doc_id].update(range(row.first_word, row.first_word + row.words))
    for doc_id, words in enumerate(map(split_words, texts)):
        for i in range(len(words) - 49):
            intact_counts[tuple(words[i : i + 50])] += removed[doc_id].isdisjoint(
                range(i, i + 50)
            )
    assert max(intact_counts.values()) == 1


def test_removes_later_exact_and_fuzzy_copies_and_preserves_other_text(spark):
    words = generate_text("passage", 120).split()
    passage = " ".join(words)
    short = " ".join(words[:49])
    inner = generate_text("inner", 55)
    fuzzy = " ".join(
        [*words[:6], "new", *words[7:40], "two", "more", *words[40:80], *words[83:]]
    )
    cases = [
        (1, f"{_generate_unique_text(1)} {passage}", ..., 0),
        (
            2,
            f"é😀 {passage.replace(' ', chr(10)).replace('k', 'K')} end",
            "é😀  end",
            120,
        ),
        (3, f"{fuzzy} {_generate_unique_text(3)}", f" {_generate_unique_text(3)}", 119),
        (4, f"{_generate_unique_text(4)} {short} {_generate_unique_text(44)}", ..., 0),
        (
            5,
            f"{inner} {_generate_unique_text(5)} {inner}",
            f"{inner} {_generate_unique_text(5)} ",
            55,
        ),
        (6, " ".join(["la"] * 5000), "la ", 4999),
        (7, passage, "", 120),
        (7, passage, "", 120),
        (None, passage, "", 120),
        *((*row[:2], ..., 0) for row in EDGE_CASE_ROWS),
    ]
    actual = remove_repeated_passages(
        create_documents_df(spark, [case[:2] for case in cases])
    ).collect()
    expected = [
        (n, text if remaining is ... else remaining, count)
        for n, text, remaining, count in cases
    ]
    assert Counter((r.doc_id, r.text, r.removed_words) for r in actual) == Counter(
        expected
    )
    assert [
        (p.source_id, p.edits) for r in actual if r.doc_id == 3 for p in r.passages
    ] == [(1, 6)]


def _generate_source_and_copy(
    name: object, length: int, identity_pct: int, edit_mode: str
) -> tuple[str, str]:
    """Return a synthetic source and a copy of ``length`` words, with edits to interior words only."""
    rng = random.Random(str(name))
    edits = length * (100 - identity_pct) // 100
    copy = generate_text(("planted", name), length).split()
    source = [[word] for word in copy]
    even_positions = [(n + 1) * length // (edits + 1) for n in range(edits)]
    for pos in (
        even_positions
        if edit_mode == "even"
        else rng.sample(range(1, length - 1), edits)
    ):
        edit_options = [[f"old{pos}"], [], [f"old{pos}", copy[pos]]]
        source[pos] = (
            rng.choice(edit_options) if edit_mode == "mixed" else edit_options[0]
        )
    return " ".join(word for words in source for word in words), " ".join(copy)


def test_detects_short_copies_down_to_minimum_identity(spark):
    edit_modes = ["even", "replaced", "mixed"]
    cases = list(product([50, 60, 75, 100], [80, 85, 90, 95], edit_modes, range(20)))
    texts = []
    for n, case in enumerate(cases):
        for side, passage in zip("ab", _generate_source_and_copy(n, *case[:3])):
            texts.append(
                f"{_generate_unique_text(f'{n}{side}')} {passage} {_generate_unique_text(f'{side}{n}')}"
            )

    covered = defaultdict(set)
    for row in find_repeated_passages(
        create_documents_df(spark, enumerate(texts))
    ).collect():
        copy = split_words(texts[row.doc_id][row.start : row.end])
        source = split_words(texts[row.source_id][row.source_start : row.source_end])
        assert (row.doc_id % 2, row.source_id) == (1, row.doc_id - 1)
        assert len(copy) == row.words >= 50
        assert edit_distance(copy, source) <= row.edits <= 0.2 * row.words
        covered[row.doc_id // 2].update(
            range(row.first_word, row.first_word + row.words)
        )
    assert len(covered) == len(cases)
    assert sum(map(len, covered.values())) > 0.99 * sum(case[0] for case in cases)


@pytest.mark.parametrize(
    "parts",
    [
        [(0, 45), (45, 90)],
        [(0, 23), (23, 45), (45, 68), (68, 90), (0, 45), (23, 68), (45, 90)],
    ],
)
def test_detects_edited_copy_when_its_fragments_appear_earlier(spark, parts):
    # The passage and its single substituted word are synthetic.
    words = _generate_unique_text("passage", 90).split()
    texts = [
        *(words[start:end] for start, end in parts),
        words,
        [*words[:45], "new", *words[46:]],
    ]
    actual = find_repeated_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert [(row.doc_id, row.source_id, row.words, row.edits) for row in actual] == [
        (len(parts) + 1, len(parts), 90, 1)
    ]


def test_detects_copy_when_most_seeds_match_an_earlier_fragment(spark):
    words = _generate_unique_text("passage", 55).split()
    texts = [words[:45], words, [*words[:45], "new", *words[46:]]]
    actual = find_repeated_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert [(row.doc_id, row.source_id, row.words, row.edits) for row in actual] == [
        (2, 1, 55, 1)
    ]


def test_detects_copies_with_fragments_before_and_after_the_source(spark, uncoalesced):
    cases = list(
        product([50, 60], [80, 90], ["replaced", "mixed"], [False, True], range(25))
    )
    texts, copy_ids = [], []
    for n, (*params, fragment_between, _) in enumerate(cases):
        source, copy = _generate_source_and_copy(("parts", n), *params)
        assert edit_distance(copy.split(), source.split()) <= 0.2 * params[0]
        fragment = " ".join(source.split()[:38])
        for passage in (fragment, source, *[fragment] * fragment_between, copy):
            texts.append(
                f"{_generate_unique_text(len(texts))} {passage} {_generate_unique_text(f'{len(texts)}b')}"
            )
        copy_ids.append(len(texts) - 1)

    detected_ids = {
        row.doc_id
        for row in find_repeated_passages(
            create_documents_df(spark, enumerate(texts))
        ).collect()
    }
    missed = [
        case for case, copy_id in zip(cases, copy_ids) if copy_id not in detected_ids
    ]
    assert detected_ids <= set(copy_ids)
    assert all(fragment_between for *_, fragment_between, _ in missed) and len(
        missed
    ) < 0.05 * len(cases)


def _brute_force_window_matches(
    texts: list[str], window_size: int, max_edits: int
) -> set[int]:
    """Return the indices of texts with a window within ``max_edits`` of any span of an earlier text."""
    vocab = defaultdict(lambda: len(vocab))
    encoded = [[vocab[word] for word in split_words(text)] for text in texts]
    width = max(map(len, encoded))
    padded = np.array(
        [word_ids + [-1] * (width - len(word_ids)) for word_ids in encoded], np.int16
    ).T
    matched_ids = set()
    for n, word_ids in list(enumerate(encoded))[1:]:
        if len(word_ids) < window_size:
            continue
        windows = np.lib.stride_tricks.sliding_window_view(
            np.array(word_ids, np.int16), window_size
        )
        cost = np.zeros((width + 1, n, len(windows)), np.int8)
        for word in windows.T:
            aligned = cost[:-1] + (padded[:, :n, None] != word)
            cost += 1
            for i in range(width):
                cost[i + 1] = np.minimum(
                    np.minimum(cost[i + 1], aligned[i]), cost[i] + 1
                )
        if cost.min() <= max_edits:
            matched_ids.add(n)
    return matched_ids


def test_recall_against_brute_force_alignment(spark, uncoalesced):
    rng, passages = random.Random(11), []
    for n, params in enumerate(
        product([50, 60], [76, 80, 80, 84], ["replaced", "mixed"] * 3)
    ):
        source, copy = _generate_source_and_copy(("all pairs", n), *params)
        passages += [
            source,
            copy,
            " ".join(source.split()[:38]),
            " ".join(copy.split()[-30:]),
        ]
    rng.shuffle(passages)
    texts = [
        f"{_generate_unique_text(n, 3)} {passage} {_generate_unique_text(f'{n}b', 3)}"
        for n, passage in enumerate(passages)
    ]

    # Multiples of 5 suffice: any other length has the same edit budget as the multiple below it.
    lengths = range(50, max(len(split_words(text)) for text in texts) + 1, 5)
    expected = set().union(
        *(_brute_force_window_matches(texts, n, n // 5) for n in lengths)
    )
    actual = {
        row.doc_id
        for row in find_repeated_passages(
            create_documents_df(spark, enumerate(texts))
        ).collect()
    }
    assert len(expected) >= 24 and actual <= expected
    assert len(actual) >= 0.9 * len(expected)


def test_detects_edited_copy_made_of_two_frequent_lines(spark, uncoalesced):
    lines = [_generate_unique_text(f"line{n}", 30) for n in range(6)]
    texts = [
        f"{lines[a]} {_generate_unique_text(f'{a}x{b}', 1)} {lines[b]}"
        for a, b in permutations(range(6), 2)
    ]
    texts.append(f"{lines[2]} two words {lines[3]}")
    actual = find_repeated_passages(
        create_documents_df(spark, enumerate(texts))
    ).collect()
    assert [(row.doc_id, row.source_id, row.words, row.edits) for row in actual] == [
        (30, 12, 62, 2)
    ]


def test_match_count_scales_linearly_when_documents_share_only_phrases(spark):
    def count_matches(num_docs: int) -> int:
        texts = [
            " ".join(
                f"{_generate_unique_text(i, 8)} {_generate_unique_text(f'{n}x{i}', 3 + (n + i) % 7)}"
                for i in range(3)
            )
            for n in range(num_docs)
        ]
        keyed_df = create_documents_df(spark, enumerate(texts)).select(
            *key_columns(), "text"
        )
        with StagingScope(spark) as staging:
            return find_matches(
                staging.stage(assign_word_positions(keyed_df, 15)),
                RepeatConfig(),
                staging,
            ).count()

    assert 0 < count_matches(256) < 2.1 * count_matches(128)


def test_fingerprints_are_not_staged_and_large_match_sets_are_batched(
    spark, uncoalesced, monkeypatch
):
    texts = [
        " ".join(
            f"{_generate_unique_text(i, 8)} {_generate_unique_text(f'{n}x{i}', 3 + (n + i) % 7)}"
            for i in range(3)
        )
        for n in range(256)
    ]
    texts += [
        text
        for n in range(20)
        for text in _generate_source_and_copy(("turns", n), 60, 85, "mixed")
    ]
    random.Random(4).shuffle(texts)
    docs_df = create_documents_df(spark, enumerate(texts))
    unbatched_rows = sorted(find_repeated_passages(docs_df).collect())
    staged_columns = []
    original_stage = StagingScope.stage

    def spy_stage(staging, df, *partition_by):
        staged_columns.append(df.columns)
        return original_stage(staging, df, *partition_by)

    monkeypatch.setattr(StagingScope, "stage", spy_stage)
    monkeypatch.setattr(leads, "_LEAST_TURN", 1 << 13)
    assert sorted(find_repeated_passages(docs_df).collect()) == unbatched_rows
    assert len({row.doc_id for row in unbatched_rows}) == 20
    assert not any("prints" in columns for columns in staged_columns)
    assert sum(columns[-1] == "chains" for columns in staged_columns) > 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_query_kept_and_removed_words_sum_to_original_count(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    docs = pq.read_table(dataset_dir / "documents.parquet").to_pylist()
    actual = queries.deduplicated_passages(spark, str(dataset_dir)).collect()
    totals = {
        row.doc_id: len(split_words(row.text)) + row.removed_words for row in actual
    }
    assert totals == {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    assert {(bool(row.source_ids), row.removed_words >= 50) for row in actual} == {
        (0, 0),
        (1, 1),
    }
