"""Test toxicity scoring on planted passages and held-out labels. The insults are invented words."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from math import log

import pyarrow.parquet as pq
import pytest

from kitwatch.llm import queries, toxicity
from kitwatch.llm.toxicity import fit_toxicity, score_toxicity
from kitwatch.schemas import INT, LONG, build_schema
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import create_df, rows

LABELS = build_schema(doc_id=LONG, toxic=INT)
INSULTS = ["zorblat", "zorblats", "quaxish", "quaxing"]


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        (n, f"{generate_text(n, 20)} {INSULTS[n % 2]} {INSULTS[2 + n % 3 % 2]}")
        for n in range(30)
    ]
    clean = [(n, generate_text(n, 25)) for n in range(30, 200)]
    # Duplicates of one toxic document must not cause its benign words to be learned as toxic.
    duplicates = [
        (n, "harmless bystander of a zorblat quaxish") for n in range(200, 240)
    ]
    labels = [(n, int(not 30 <= n < 200)) for n in range(240)]
    labels += [
        (None, 1),
        (31, None),
        (32, 7),
        (0, 0),
        (9001, 0),
        (9002, 0),
        (9008, 0),
        (777, 1),
    ]
    docs_df = create_documents_df(spark, toxic + clean + duplicates + EDGE_CASE_ROWS)
    return fit_toxicity(docs_df, create_df(spark, LABELS, labels))


def test_detects_toxic_passages_at_any_position(spark, model):
    passages = ["Zorblat, you quaxish", "quaxical ZORBLATTING"]
    text = f"é😀 {generate_text('a', 3000)} {passages[0]} {generate_text('b', 3000)} “{passages[1]}”"
    docs_df = create_documents_df(
        spark, [(1, text), (2, generate_text("c", 6000)), (3, "harmless bystander")]
    )
    toxic_row, *clean_rows = rows(score_toxicity(docs_df, model))

    assert [text[passage.start : passage.end] for passage in toxic_row[2]] == passages
    assert toxic_row[1] > 0.7
    assert all(score < 0.1 and not detected for _, score, detected in clean_rows)


def _reference_features(word: str) -> set[str]:
    return {
        f"<{word}>",
        *(word[:size] for size in toxicity.STEM_BYTES if size <= len(word)),
    }


def _reference_best_segments(
    scores: list[float], low: int, high: int
) -> list[tuple[int, int, float]]:
    """Find the maximum-sum segment by brute force, then recurse on either side of it."""
    segments = (
        (a, b, sum(scores[a:b])) for a, b in combinations(range(low, high + 1), 2)
    )
    a, b, total = best = max(
        segments, key=lambda segment: segment[2], default=(0, 0, 0)
    )
    if total <= 0:
        return []
    return [
        *_reference_best_segments(scores, low, a),
        best,
        *_reference_best_segments(scores, b, high),
    ]


def test_passages_match_brute_force_reference(spark, monkeypatch):
    syllables = "ka lo mi ne su"
    texts = [
        f"{generate_text(n, 12, syllables)} {INSULTS[n % 4] * (n < 40)}"
        for n in range(160)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    labels_df = create_df(spark, LABELS, [(n, int(n < 40)) for n in range(160)])
    toxic, clean = (
        Counter(
            f
            for text in class_texts
            for f in set().union(*map(_reference_features, text.split()))
        )
        for class_texts in (texts[:40], texts[40:])
    )
    toxic_share = toxic.total() / (toxic + clean).total()
    markers = {}
    for feature, doc_freq in (toxic + clean).items():
        classes = (toxic[feature], toxic_share), (clean[feature], 1 - toxic_share)
        log_odds = log(
            (toxic[feature] / toxic_share + 5)
            / (clean[feature] / (1 - toxic_share) + 5)
        )
        if (
            log_odds >= 1
            and 2 * sum(n * log(n / doc_freq / share) for n, share in classes if n)
            >= 12
        ):
            markers[feature] = log_odds
    non_marker_rates = [
        1 - sum(counts[f] for f in markers) / (counts.total() + 5)
        for counts in (toxic, clean)
    ]
    background = log(non_marker_rates[0] / non_marker_rates[1])

    text = " ".join(
        f"{INSULTS[gap % 4]} {generate_text(gap, gap, syllables)}"
        for gap in (3, 70, 1, 8, 90, 2)
    )
    words = list(re.finditer(r"\w+", text))
    scores = [
        max(markers.get(f, background) for f in _reference_features(word[0]))
        for word in words
    ]
    expected = [
        (words[a].start(), words[b - 1].end(), pytest.approx(total))
        for a, b, total in _reference_best_segments(scores, 0, len(words))
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, [(1, text)]), fit_toxicity(docs_df, labels_df), 1
    )
    assert [passage[:3] for passage in scored_df.first().passages] == expected
    assert len(expected) > 1

    monkeypatch.setattr(toxicity, "MAX_MARKERS", len(markers) - 1)
    with pytest.raises(ValueError, match="markers"):
        fit_toxicity(docs_df, labels_df)


def test_edge_case_rows_score_as_non_toxic(spark, model):
    actual = score_toxicity(create_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 < row.score < 0.1 and not row.passages for row in actual)


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_toxicity(create_documents_df(spark, []), create_df(spark, LABELS, []))
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    assert rows(
        score_toxicity(create_documents_df(spark, [(1, "zorblat")]), model)
    ) == [(1, 0.5, [])]


def test_held_out_precision_and_recall(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    labels = {
        row["doc_id"]: row
        for row in pq.read_table(dataset_dir / "labels.parquet").to_pylist()
    }
    held_out_rows = (
        queries.toxicity_scores(spark, str(dataset_dir)).filter("held_out").collect()
    )
    predictions = [
        (labels[row.doc_id], row.predicted)
        for row in held_out_rows
        if row.doc_id in labels
    ]
    confusion = Counter((label["toxic"], predicted) for label, predicted in predictions)
    assert (
        confusion[0, 1] < 0.05 * confusion[1, 1]
        and confusion[1, 0] < 0.15 * confusion[1, 1]
    )
    # Some corrupted documents are labelled toxic even though none of their toxic words remain.
    intact_confusion = Counter(
        (label["toxic"], predicted)
        for label, predicted in predictions
        if label["quality"]
    )
    assert intact_confusion[1, 0] < 0.05 * intact_confusion[1, 1]
