"""Tests for near-duplicate grouping, checked against an all-pairs comparison of shingle sets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq

from kitwatch.llm import near_dedup, queries
from kitwatch.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)


def _generate_texts() -> list[str]:
    base = generate_text("base", 200)
    passage = generate_text("passage", 60)
    distinct_words = [f"w{n}" for n in range(300)]
    return [
        *(replace_random_words(base, seed, seed % 9) for seed in range(1, 70)),
        *[base.upper().replace("É", "é").replace("Ü", "ü").replace(" ", "\n\t")] * 40,
        *(f"{passage} {generate_text(seed, 4 + seed % 14)}" for seed in range(40)),
        # A transitive chain in which only adjacent texts are similar.
        *(
            " ".join(distinct_words[start : start + 100])
            for start in (50, 0, 30, 10, 40, 20)
        ),
        # A Jaccard similarity of 3/4 meets the threshold exactly; 2/3 falls below it.
        "a b c d e f g h",
        "a b c d e f g",
        "i j k l m n o",
        "i j k l m n",
        "Few words",
        "few  WORDS",
        "words few",
        "É",
        "é",
    ]


RECORDS = [*enumerate(_generate_texts()), (None, "few words"), *EDGE_CASE_ROWS]


def _shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))} - {()}


def _reference_components(records: list[tuple]) -> tuple[list[set], list[int]]:
    shingle_sets, labels = [_shingles(record[1]) for record in records], list(
        range(len(records))
    )
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if overlap and 100 * overlap >= 75 * (len(first) + len(second) - overlap):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return shingle_sets, labels


def _reference_groups(records: list[tuple]) -> Counter:
    shingle_sets, labels = _reference_components(records)
    expected = Counter()
    for record, shingles, label in zip(records, shingle_sets, labels):
        member_ids = {
            other[0]
            for other, other_label in zip(records, labels)
            if other_label == label
        } - {None}
        min_id = min(member_ids, default=None)
        expected[record[0], len(shingles), min_id, record[0] == min_id] += 1
    return expected


def test_groups_match_connected_components_of_similar_pairs(spark):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, RECORDS), SimilarityConfig(tile_nodes=8)
    )
    assert Counter(map(tuple, groups_df.collect())) == _reference_groups(RECORDS)


def test_tile_count_scales_linearly_for_pages_sharing_a_template(spark, monkeypatch):
    tile_counts = []
    original_tiles = near_dedup._tiles
    template = generate_text("template", 140)

    def record_tile_count(*args):
        tile_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(near_dedup, "_tiles", record_tile_count)
    for num_pages in (200, 600):
        texts = [
            f"{template} {generate_text(('page', n), 46)}" for n in range(num_pages)
        ]
        # One page is short enough to match the template itself, and one has a near duplicate.
        texts += [
            template,
            f"{template} {generate_text('short', 45)}",
            replace_random_words(texts[7], 1, 2),
        ]
        records = list(enumerate(texts))
        groups_df = find_near_duplicate_groups(
            create_documents_df(spark, records), SimilarityConfig(tile_nodes=8)
        )
        assert Counter(map(tuple, groups_df.collect())) == _reference_groups(records)
    assert tile_counts[1] < 3.5 * tile_counts[0]


def test_near_duplicates_query_matches_reference(spark, data_dir):
    table = pq.read_table(
        data_dir / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    )
    actual = queries.near_duplicates(spark, str(data_dir / "sf0.001")).collect()
    assert Counter(map(tuple, actual)) == _reference_groups(
        list(zip(*table.to_pydict().values()))
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text("group", 100)
    records = [
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 2, 1)),
        (None, text),
        *EDGE_CASE_ROWS,
    ]
    result_df = drop_near_duplicates(create_documents_df(spark, records))
    deduplicated_rows = result_df.collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [2, *(row[0] for row in set(EDGE_CASE_ROWS))]
    )
    assert_columns_untouched(result_df, deduplicated_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
