"""Toxicity detection: find passages whose summed token log-odds are improbably high for clean text.

A token's score is the highest log-odds among its *markers*: features indicative of toxicity, either
the token itself or one of its stems. All other tokens get a slightly negative background score. The
maximal scoring segments of a text are its candidate passages. In clean text of ``n`` tokens, the
number of segments that reach a score ``s`` is Poisson with a mean proportional to
``n * exp(-decay * s)`` (Karlin and Altschul 1990), so the maximum score follows a Gumbel
distribution. This makes passages comparable across texts of different lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    transform,
    when,
    xxhash64,
)

from kitwatch.llm import arrays
from kitwatch.llm.documents import select_texts
from kitwatch.llm.segments import find_maximal_segments
from kitwatch.runtime import StagingScope, ensure_scan_parallelism

STEM_BYTES = (4, 5, 6, 7, 8)
MIN_LOG_ODDS = 1.0
# The model is collected to the driver and broadcast, so cap the number of markers (128 MB stored).
MAX_MARKERS = 1 << 22

_COUNT_BATCH_BYTES = 16 << 20
_SIGNATURE_WORDS = 5
_SEGMENTS_SCHEMA = (
    "n_tokens long, segments array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for :func:`fit_toxicity`."""

    # Maximum number of labelled rows to use, sampled by a hash of their id.
    sample_size: int = 100_000
    # Dirichlet prior strength: pseudo-documents added per token, at the overall class ratio.
    prior_documents: float = 5.0
    # Minimum likelihood-ratio statistic for a feature to be selected as a marker.
    min_evidence: float = 12.0


@dataclass(frozen=True)
class FeatureWeights:
    hashes: pd.Index
    # Rows: log-odds leaving out one clean document, leaving out one toxic document, and on the full
    # counts. The last column holds the background score for all other tokens.
    log_odds: np.ndarray


@dataclass(frozen=True)
class BackgroundModel:
    """Null model for clean text: segments per token and their score decay above ``MIN_LOG_ODDS``."""

    rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the negative log p-value of the segment's score in clean text of ``n_tokens``."""
        excess = segment["score"] - MIN_LOG_ODDS
        log_expected = log(col("n_tokens") * self.rate) - excess * self.decay
        exact = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(exact)

    def evidence(self) -> Column:
        """Return ``log1p`` of the total surprisal of a text's ``segments``."""
        total = aggregate("segments", lit(0.0), lambda acc, s: acc + self.surprise(s))
        return log1p(total)


@dataclass(frozen=True)
class ToxicityModel:
    markers: FeatureWeights
    clean: BackgroundModel
    # Base rate of toxicity among texts with no evidence, and the logistic calibration above it.
    floor: float
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 0 or 1.

    Null ids and other labels are ignored, and an id with both labels counts as toxic. Repeated ids,
    exact duplicates and most near-duplicates are deduplicated. Calibration uses leave-one-out
    scores. If either class is missing, there are no markers and all texts get the same score.
    Markers are never truncated: exceeding ``MAX_MARKERS`` raises ``ValueError``.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND CAST(toxic AS int) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.sample_size)
    )
    with StagingScope(docs.sparkSession) as staging:
        examples = ensure_scan_parallelism(
            staging.stage(
                select_texts(docs)
                .join(broadcast(sample), "doc_id")
                .groupBy("doc_id", "toxic")
                .agg(F.min("text").alias("text"))
                .mapInArrow(
                    _add_minhash_signatures,
                    "doc_id long, toxic int, text string, signature long",
                )
            )
        )
        deduplicated_ids = examples.groupBy("signature", "toxic").agg(
            F.min("doc_id").alias("doc_id")
        )
        examples = examples.join(
            broadcast(deduplicated_ids), "doc_id", "left_semi"
        ).select("toxic", "text")
        markers = _fit_feature_weights(examples, config, staging)
        segmented = staging.stage(_with_segments(examples, markers, "toxic int"))
        background_model = _fit_background_model(segmented.where("toxic = 0"))
        calibration_data = segmented.select(
            background_model.evidence(), "toxic"
        ).toArrow()
    evidence, toxic = (column.to_numpy() for column in calibration_data.columns)
    # Exclude toxic texts with no markers: they are uninformative and would flatten the logistic fit.
    is_false_negative = (evidence == 0) & (toxic == 1)
    floor = float(is_false_negative.sum() / ((evidence == 0).sum() + 1))
    coefficients = _fit_platt_scaling(
        evidence[~is_false_negative], toxic[~is_false_negative]
    )
    return ToxicityModel(markers, background_model, floor, *coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Return ``doc_id``, a probability ``score`` and the toxic ``passages`` for each row of ``docs``.

    A passage has a ``start`` and an exclusive ``end`` in code points, its summed log-odds as
    ``score``, and a ``p_value`` of at most ``significance``. Scores depend only on the text, which
    is never truncated, so identical texts score the same. Null and empty texts score like any text
    without a marker. Null and duplicate ids are passed through, other columns are ignored, and
    empty input gives empty output.
    """
    odds_against = exp(-model.intercept - model.clean.evidence() * model.slope)
    surprisal = model.clean.surprise
    passages = transform(
        "segments", lambda s: s.withField("p_value", exp(-surprisal(s)))
    )
    return _with_segments(select_texts(docs), model.markers, "doc_id long").select(
        "doc_id",
        (model.floor + (1 - model.floor) / (1 + odds_against)).alias("score"),
        F.filter(passages, lambda passage: passage["p_value"] <= significance).alias(
            "passages"
        ),
    )


def _fit_feature_weights(
    examples: DataFrame, config: TrainingConfig, staging: StagingScope
) -> FeatureWeights:
    counts = staging.stage(
        examples.mapInArrow(_count_features, "feature long, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return FeatureWeights(pd.Index([], dtype=np.int64), np.full((3, 1), -1.0))
    toxic_share = total_toxic / (total_clean + total_toxic)
    prior = config.prior_documents

    def significant_log_odds(clean: Column, toxic: Column) -> Column:
        log_odds = log(
            (toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior)
        )
        g_statistic = 2 * sum(
            when(
                observed > 0, observed * log(observed / (clean + toxic) / expected)
            ).otherwise(0)
            for observed, expected in ((toxic, toxic_share), (clean, 1 - toxic_share))
        )
        return when(
            (log_odds >= MIN_LOG_ODDS) & (g_statistic >= config.min_evidence), log_odds
        )

    clean, toxic = col("clean"), col("toxic")
    variants = {
        "less_clean": significant_log_odds(greatest(clean - 1, lit(0)), toxic),
        "less_toxic": significant_log_odds(clean, greatest(toxic - 1, lit(0))),
        "counted": significant_log_odds(clean, toxic),
    }
    candidates = (
        counts.withColumns(variants)
        .where("less_clean IS NOT NULL")
        .limit(MAX_MARKERS + 1)
        .toArrow()
        .to_pandas()
    )
    if len(candidates) > MAX_MARKERS:
        raise ValueError(
            f"over {MAX_MARKERS} markers: lower sample_size or raise min_evidence"
        )
    markers = candidates[candidates["counted"].notna()]
    non_marker_toxic = 1 - markers["toxic"].sum() / (total_toxic + prior)
    non_marker_clean = 1 - markers["clean"].sum() / (total_clean + prior)
    background_score = min(math.log(non_marker_toxic / non_marker_clean), -1e-3)
    weights = np.pad(
        candidates[list(variants)].to_numpy(float).T,
        ((0, 0), (0, 1)),
        constant_values=np.nan,
    )
    return FeatureWeights(
        pd.Index(candidates["feature"]), np.nan_to_num(weights, nan=background_score)
    )


def _fit_background_model(segmented: DataFrame) -> BackgroundModel:
    """Fit the score tail by maximum likelihood, with a prior of one segment and a decay of 1."""
    excess_sql = (
        f"aggregate(segments, 0D, (total, s) -> total + s.score - {MIN_LOG_ODDS}D)"
    )
    totals = segmented.selectExpr(
        "sum(size(segments))", "sum(n_tokens)", f"sum({excess_sql})"
    ).first()
    num_segments, num_tokens, total_excess = (1 + (total or 0) for total in totals)
    return BackgroundModel(
        rate=num_segments / num_tokens, decay=num_segments / total_excess
    )


def _fit_platt_scaling(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method, using the smoothed targets of Platt (1999)."""
    positives = toxic.sum()
    negatives = len(toxic) - toxic.sum()
    targets = np.where(
        toxic == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([np.ones(len(toxic)), evidence])
    weights = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        fitted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (fitted * (1 - fitted)) @ design + ridge * np.eye(2)
        weights += np.linalg.solve(
            hessian, design.T @ (targets - fitted) - ridge * weights
        )
    return float(weights[0]), max(float(weights[1]), 0.0)


def _with_segments(
    df: DataFrame, markers: FeatureWeights, passthrough_schema: str
) -> DataFrame:
    broadcast_markers = df.sparkSession.sparkContext.broadcast(vars(markers))
    return df.mapInArrow(
        partial(_segment_batches, broadcast_markers),
        f"{passthrough_schema}, {_SEGMENTS_SCHEMA}",
    )


class _Tokens:
    """A batch of texts tokenized into lowercase alphanumeric runs."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = data, bounds = arrays.flatten_bytes(
            pc.utf8_lower(texts)
        )
        is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        # Typographic quotes, dashes and spaces are three bytes long and begin with E2 80.
        punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        is_word_byte[punctuation_starts[:, None] + np.arange(3)] = False
        self.words = arrays.split_words(data, bounds, is_word_byte)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one feature row (hash and stems) per distinct token, and each token's row index."""
        codes, hashes = pd.factorize(self.words.hashes)
        representatives = np.empty(len(hashes), np.intp)
        representatives[codes] = np.arange(len(codes))
        starts = self.words.starts[representatives, None]
        stem_sizes = np.array(STEM_BYTES)
        has_stem = starts + stem_sizes <= self.words.ends[representatives, None]
        stems = np.where(
            has_stem,
            arrays.pack_leading_bytes(self.data, starts, stem_sizes),
            hashes[:, None],
        )
        return np.column_stack([hashes, stems]).view(np.int64), codes


def _add_minhash_signatures(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Add a MinHash ``signature`` for deduplication. Texts shorter than a shingle sum their word hashes."""
    for batch in arrays.rebatch_by_text_size(batches):
        words = _Tokens(batch["text"]).words
        shingles, _, bounds = arrays.window_hashes(words, _SIGNATURE_WORDS)
        min_hashes = arrays.reduce_segments(np.minimum, shingles, bounds)
        text_hashes = arrays.reduce_segments(np.add, words.hashes, words.bounds)
        signatures = np.where(np.diff(bounds) > 0, min_hashes, text_hashes).view(
            np.int64
        )
        yield batch.append_column("signature", pa.array(signatures))


def _count_features(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency in the clean and toxic classes."""
    for batch in arrays.rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
        for label in batch["toxic"].unique().to_pylist():
            doc_features = []
            for chunk in arrays.rebatch_by_text_size(
                [batch.filter(pc.equal(batch["toxic"], label))]
            ):
                tokens = _Tokens(chunk["text"])
                features, codes = tokens.features()
                for doc_codes in np.split(codes, tokens.words.bounds[1:-1]):
                    doc_features.append(
                        arrays.distinct(features[arrays.distinct(doc_codes)])
                    )
            features, counts = np.unique(
                np.concatenate(doc_features), return_counts=True
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "clean": counts * (1 - label),
                    "toxic": counts * label,
                }
            )


def _segment_batches(
    shared: Broadcast, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its maximal scoring segments. Labelled texts use leave-one-out weights."""
    markers = FeatureWeights(**shared.value)
    background_score = markers.log_odds[-1, -1]
    for batch in arrays.rebatch_by_text_size(batches):
        tokens = _Tokens(batch["text"])
        words, (features, codes) = tokens.words, tokens.features()
        marker_indices = markers.hashes.get_indexer(features.ravel()).reshape(
            features.shape
        )
        hits = np.flatnonzero((marker_indices >= 0).any(axis=1)[codes])
        hit_bounds = np.searchsorted(hits, words.bounds)
        variant = -1
        if "toxic" in batch.column_names:
            variant = batch["toxic"].to_numpy()[
                arrays.bounds_to_segment_ids(hit_bounds), None
            ]
        # Tokens between two hits all have the background score, so collapse each gap into one entry.
        scores = np.column_stack(
            [
                (np.diff(hits, prepend=-1) - 1) * background_score,
                markers.log_odds[variant, marker_indices[codes[hits]]].max(axis=1),
            ]
        )
        rows = [
            (text_index, hits[first + start // 2], hits[first + end // 2 - 1], score)
            for text_index, (first, last) in enumerate(
                zip(hit_bounds[:-1], hit_bounds[1:])
            )
            for start, end, score in find_maximal_segments(
                scores[first:last].ravel().tolist()
            )
        ]
        yield (
            batch.drop_columns(["text"])
            .append_column("n_tokens", pa.array(np.diff(words.bounds)))
            .append_column(
                "segments",
                _to_code_point_segments(tokens, np.array(rows).reshape(-1, 4)),
            )
        )


def _to_code_point_segments(tokens: _Tokens, rows: np.ndarray) -> pa.Array:
    """Convert (text index, first token, last token, score) rows to per-text lists of code point spans."""
    text_index, first_token, last_token = rows[:, :3].astype(np.int64).T
    byte_offsets = (
        tokens.text_bounds[text_index],
        tokens.words.starts[first_token],
        tokens.words.ends[last_token],
    )
    text_start, start, end = arrays.code_point_offsets(
        tokens.data, np.stack(byte_offsets)
    )
    segments = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, rows[:, 3].copy()],
        ["start", "end", "score"],
    )
    bounds = np.searchsorted(text_index, np.arange(len(tokens.text_bounds)))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), segments)
