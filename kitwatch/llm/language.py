"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kitwatch.llm import arrays
from kitwatch.llm.documents import select_texts

UNDETERMINED = "und"
# The model is collected to the driver and broadcast, so cap its size (128 MB as float32).
MAX_CELLS = 1 << 25

# The 32-bit multiplier of Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramConfig:
    """Features: n-grams of 1 to ``longest`` lowercase characters, in ``2 ** bits`` hash buckets."""

    longest: int = 4
    bits: int = 17

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash the n-grams of ``texts`` and return their bucket ids and each text's bounds.

        The bucket array has one row per n-gram length and one column per start character. Texts are
        padded with a space at both ends. N-grams that overrun a text get bucket ``2 ** bits``.
        """
        padded = [
            f" {text} " if text else "" for text in pc.utf8_lower(texts).to_pylist()
        ]
        code_points = np.maximum(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
        )
        bounds = arrays.lengths_to_bounds(
            np.fromiter(map(len, padded), np.int64, len(padded))
        )
        buckets = np.empty((self.longest, len(code_points)), np.intp)
        hashes = np.ones(len(code_points), np.uint32)
        for offset, row in enumerate(buckets):
            shifted = code_points[offset:]
            hashes ^= hashes >> np.uint32(15)
            hashes[: len(shifted)] += shifted
            hashes *= _MULTIPLIER
            row[:] = hashes >> np.uint32(32 - self.bits)
            n_incomplete = np.minimum(np.diff(bounds), offset)
            row[arrays.concat_ranges(bounds[1:] - n_incomplete, n_incomplete)] = (
                1 << self.bits
            )
        return buckets, bounds


@dataclass(frozen=True)
class LanguageModel:
    ngrams: NgramConfig
    languages: tuple[str, ...]
    log_priors: np.ndarray
    # One row per bucket and one column per language, plus a final zero row for incomplete n-grams.
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, ngrams: NgramConfig = NgramConfig(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model on all rows with a non-null ``text`` and ``lang``, including duplicates.

    Each task pre-aggregates its n-gram counts, so a skewed language distribution is safe. Raises
    ``ValueError`` if the number of languages would make the model exceed ``MAX_CELLS``.
    """
    n_buckets = 1 << ngrams.bits
    labelled_df = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    lang_col = col("lang").cast("string")
    lang_counts = sorted(
        labelled_df.groupBy(lang_col).count().take(MAX_CELLS // n_buckets + 1)
    )
    if len(lang_counts) * n_buckets > MAX_CELLS:
        raise ValueError(
            f"more than {MAX_CELLS // n_buckets} languages need fewer than {n_buckets} buckets"
        )
    languages = tuple(name for name, _ in lang_counts)
    cell_counts = (
        select_texts(labelled_df, lang_col)
        .mapInArrow(partial(_count_ngrams, ngrams, languages), "cell int, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full((len(languages), n_buckets), smoothing)
    counts.reshape(-1)[cell_counts["cell"].to_numpy()] += cell_counts[
        "count"
    ].to_numpy()
    log_probs = np.zeros((n_buckets + 1, len(languages)), np.float32)
    log_probs[:n_buckets] = np.log(counts / counts.sum(axis=1, keepdims=True)).T
    doc_counts = np.array([count for _, count in lang_counts], float)
    return LanguageModel(
        ngrams, languages, np.log(doc_counts / doc_counts.sum()), log_probs
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and its posterior ``score``.

    Predictions use only the text, without truncation. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language
    that sorts first. Null and duplicate ids are passed through, other columns are ignored, and
    empty input returns no rows.
    """
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    predict = partial(
        _predict, replace(model, log_probabilities=np.empty(0)), broadcast_matrix
    )
    return select_texts(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def _count_ngrams(
    ngrams: NgramConfig, languages: tuple[str, ...], batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    n_buckets = 1 << ngrams.bits
    counts = np.zeros((len(languages), n_buckets), np.int64)
    for batch in batches:
        for language in batch["lang"].unique():
            bucket_counts = counts[languages.index(language.as_py())]
            for chunk in arrays.rebatch_by_text_size(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                bucket_counts += np.bincount(
                    ngrams.of(chunk["text"])[0].ravel(), minlength=n_buckets
                )[:n_buckets]
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cells.astype(np.int32), "count": counts.ravel()[cells]}
    )


def _log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Multiply the texts' sparse n-gram counts by the model's log-probability matrix."""
    buckets, bounds = model.ngrams.of(texts)
    totals = np.zeros((len(texts), len(model.languages)))
    # Look up matrix rows in fixed-size chunks to bound memory use on long texts.
    chunk_size = max(arrays.SLICE_BYTES // len(model.languages), 1)
    for start in range(0, bounds[-1], chunk_size):
        log_probs = sum(
            model.log_probabilities.take(row[start : start + chunk_size], 0)
            for row in buckets
        )
        chunk_bounds = np.clip(bounds - start, 0, len(log_probs))
        text_indices = np.flatnonzero(np.diff(chunk_bounds))
        totals[text_indices] += np.add.reduceat(
            log_probs, chunk_bounds[text_indices], dtype=float
        )
    return totals


def _predict(
    model: LanguageModel, matrix: Broadcast, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    model = replace(model, log_probabilities=matrix.value)
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in arrays.rebatch_by_text_size(batches):
        label_ids = np.full(len(batch), len(model.languages))
        scores = np.zeros(len(batch))
        if model.languages:
            has_letters = pc.match_substring_regex(batch["text"], r"\pL").fill_null(
                False
            )
            log_joint = model.log_priors + _log_likelihoods(
                model, batch["text"].filter(has_letters)
            )
            has_letters = has_letters.to_numpy(zero_copy_only=False)
            label_ids[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(label_ids),
                "score": scores,
            }
        )
