"""Tests for language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from kitwatch.llm import queries
from kitwatch.llm.language import NgramConfig, fit_language_model, identify_languages
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import rows

# The first two languages use the same letters, so only letter order distinguishes them.
SYLLABLES = {"one": "kal mor tis", "two": "lak rom sit", "three": "日 本 語"}
LABELLED = [
    (n, generate_text(n, 30, SYLLABLES[lang]), None, lang)
    for lang in SYLLABLES
    for n in range(9)
]


def test_classifies_unseen_texts_and_returns_und_for_texts_without_letters(spark):
    model = fit_language_model(
        create_documents_df(
            spark, [*LABELLED, *EDGE_CASE_ROWS, (1, None, None, "unwritten")]
        )
    )
    assert model.languages == ("one", "three", "two")

    mixed_text = f"{generate_text(1, 2000, SYLLABLES['one'])} {generate_text(1, 90_000, SYLLABLES['two'])}"
    cases = [
        (generate_text("new", 5, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    cases += [(mixed_text, "two"), (None, "und"), ("", "und"), ("12 ?! 😀", "und")]
    predictions_df = identify_languages(
        create_documents_df(spark, enumerate(text for text, _ in cases)), model
    )
    expected = [(lang, pytest.approx(float(lang != "und"))) for _, lang in cases]
    assert [row[1:] for row in rows(predictions_df)] == expected

    edge_case_predictions = identify_languages(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert Counter(row.doc_id for row in edge_case_predictions) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in edge_case_predictions)


def test_score_is_posterior_and_ties_resolve_to_first_language(spark):
    labelled_df = create_documents_df(
        spark, [(1, "aab", None, "y"), (2, "abb", None, "x")]
    )
    model = fit_language_model(labelled_df, NgramConfig(longest=1), smoothing=1)
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "a"), (2, "ab")]), model
    )
    assert rows(predictions_df) == [(1, "y", pytest.approx(3 / 5)), (2, "x", 0.5)]


def test_posteriors_match_reference_naive_bayes(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {text.lower()} "
        return [
            padded[pos : pos + n]
            for n in (1, 2, 3)
            for pos in range(len(padded) - n + 1)
        ]

    syllables = {"x": "a ab", "y": "b ab é"}
    num_buckets = 2**20
    smoothing = 1e-4
    labelled = [
        (n, generate_text(n, 4, syllables[lang]), None, lang)
        for n, lang in enumerate("xxxyy")
    ]
    texts = [generate_text(("new", n), 1, "a b").upper() for n in range(30)]
    expected = []
    for text in texts:
        joint = {}
        for lang in syllables:
            train_texts = [row[1] for row in labelled if row[3] == lang]
            counts = Counter(
                ngram
                for train_text in train_texts
                for ngram in extract_ngrams(train_text)
            )
            total = counts.total() + smoothing * num_buckets
            joint[lang] = len(train_texts) * math.prod(
                (counts[g] + smoothing) / total for g in extract_ngrams(text)
            )
        best_lang = max(joint, key=joint.get)
        expected.append(
            (best_lang, pytest.approx(joint[best_lang] / sum(joint.values()), rel=1e-4))
        )

    model = fit_language_model(
        create_documents_df(spark, labelled), NgramConfig(longest=3, bits=20), smoothing
    )
    predictions_df = identify_languages(
        create_documents_df(spark, enumerate(texts)), model
    )
    assert [row[1:] for row in rows(predictions_df)] == expected


def test_handles_empty_training_set_and_empty_input(spark):
    model = fit_language_model(create_documents_df(spark, []))
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    assert rows(
        identify_languages(create_documents_df(spark, [(1, "text")]), model)
    ) == [(1, "und", 0.0)]


def test_held_out_accuracy(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.01/documents.parquet")
    labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    predictions = queries.predicted_languages(spark, str(data_dir / "sf0.01")).collect()
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(correct) >= 0.98 * len(correct) > 0
