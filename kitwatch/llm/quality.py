"""Quality filters: remove per-host boilerplate lines and drop short or repetitive documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, expr, inline, xxhash64

from kitwatch.llm import arrays
from kitwatch.llm.documents import (
    DOC_KEY,
    delete_lines,
    key_columns,
    to_keyed_rows,
    shuffle_hash_join,
    select_texts,
)
from kitwatch.runtime import stage

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_PROFILE_SCHEMA = (
    "doc_id long, doc long, digest long, host long, "
    + "".join(f"{name} long, " for name in _METRIC_COLUMNS)
    + "lines array<struct<line: long, number: int, words: int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`assess_documents`."""

    # Name of the column that identifies a document's host.
    host: str = "source"
    # A line is boilerplate on a host if its document frequency there exceeds both thresholds.
    max_line_documents: int = 5
    max_line_share: float = 0.01
    # Minimum word count, both before and after boilerplate removal.
    min_words: int = 20
    # Maximum percentage of a document's words in repeated n-grams and in boilerplate, respectively.
    max_repeat_percent: int = 30
    max_removed_percent: int = 70


def assess_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row of ``docs``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line in the same text.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: the text is too short or too repetitive before boilerplate removal.
    - ``removed_lines`` (0-based, null if none) and ``removed_words``: boilerplate line numbers and
      word count.
    - ``depleted``: too little text remains after boilerplate removal.

    Boilerplate matching normalises case, whitespace and digits. Documents with identical text,
    including duplicate rows, count once, so copies are left to deduplication instead of causing the
    original to be flagged as boilerplate. A null host is treated as its own host, and null ids are
    passed through. Null and empty texts have no words and fail. Texts are never truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs, *key_columns(), _hash_host(col(rules.host)))
    profiles = stage(texts.mapInArrow(_profile_batches, _PROFILE_SCHEMA))
    n_words = col("n_words")
    removed_words = col("removed_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    has_excess_boilerplate = 100 * removed_words > rules.max_removed_percent * n_words
    return (
        profiles.drop("lines")
        .join(_find_boilerplate(profiles, rules), [*DOC_KEY, "host"], "left")
        .fillna({"removed_words": 0})
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn(
            "depleted",
            (removed_words > 0)
            & ((n_words - removed_words < rules.min_words) | has_excess_boilerplate),
        )
        .withColumn("kept", expr("NOT base_failed AND NOT depleted"))
    )


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass :func:`assess_documents`, with all columns and boilerplate removed."""
    join_keys = [*DOC_KEY, "host"]
    affected_docs = (
        assess_documents(docs, rules)
        .filter("NOT kept OR removed_words > 0")
        .select(*join_keys, "kept", "removed_lines")
        .distinct()
    )
    keyed_docs = to_keyed_rows(docs).select("*", _hash_host(col("row")[rules.host]))
    keyed_docs = shuffle_hash_join(keyed_docs, affected_docs, join_keys, "left").filter(
        "kept IS NOT FALSE"
    )
    return delete_lines(keyed_docs, "removed_lines").select("row.*")


def _hash_host(host: Column) -> Column:
    return xxhash64(host.cast("string")).alias("host")


def _find_boilerplate(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``removed_lines`` and ``removed_words`` for documents that contain boilerplate."""
    lines = profiles.select(*DOC_KEY, "host", inline("lines"))
    host_doc_counts = profiles.groupBy("host").agg(
        count_distinct("digest").alias("host_documents")
    )
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(count_distinct("digest").alias("documents"))
        .filter(col("documents") > rules.max_line_documents)
        .join(stage(host_doc_counts), "host")
        .filter(col("documents") > rules.max_line_share * col("host_documents"))
    )
    return (
        lines.join(
            stage(frequent_lines.select("host", "line")), ["host", "line"], "left_semi"
        )
        .groupBy(*DOC_KEY, "host")
        .agg(expr("sort_array(collect_set(struct(number, words))) AS found"))
        .selectExpr(
            *DOC_KEY,
            "host",
            "found.number AS removed_lines",
            "aggregate(found.words, 0L, (total, words) -> total + words) AS removed_words",
        )
    )


def _profile_batches(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    for batch in arrays.rebatch_by_text_size(batches):
        data, bounds = arrays.flatten_bytes(batch["text"])
        words = arrays.split_words(data, bounds)
        word_bytes = arrays.reduce_segments(
            np.add, words.ends - words.starts, words.bounds
        )
        metrics = (
            np.diff(words.bounds),
            word_bytes - _count_per_text(data & 0xC0 == 0x80, bounds),
            _count_per_text(is_symbol[data], bounds),
            [
                _count_duplicate_lines(text)
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ],
            _count_repeated_words(words),
        )
        profile = batch.drop_columns(["text"])
        for name, values in zip(_METRIC_COLUMNS, metrics):
            profile = profile.append_column(name, pa.array(values, pa.int64()))
        yield profile.append_column("lines", _hash_normalised_lines(batch["text"]))


def _count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _count_duplicate_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: arrays.Words) -> np.ndarray:
    hashes, window_starts, bounds = arrays.window_hashes(words, REPEAT_WINDOW)
    repeat_starts = window_starts[
        arrays.is_duplicated(
            hashes + arrays.bounds_to_segment_ids(bounds).astype(np.uint64)
        )
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return _count_per_text(is_repeated, words.bounds)


def _hash_normalised_lines(texts: pa.Array) -> pa.Array:
    """Return the hash, line number and word count of every non-blank line in each text."""
    data, bounds = arrays.flatten_bytes(pc.utf8_lower(texts))
    words = arrays.split_words(
        np.where(data - ord("0") < 10, np.uint8(ord("0")), data), bounds
    )
    newlines = np.flatnonzero(data == ord("\n"))
    first_words = np.searchsorted(words.starts, np.concatenate([newlines, bounds]))
    line_bounds = arrays.distinct(first_words)
    line_starts = line_bounds[:-1]
    word_counts = np.diff(line_bounds)
    word_positions = arrays.concat_ranges(
        np.zeros_like(line_starts), word_counts
    ).astype(np.uint64)
    hashes = np.add.reduceat(arrays.mix64(words.hashes + word_positions), line_starts)
    text_bounds = np.searchsorted(line_starts, words.bounds)
    newlines_before_text = np.searchsorted(newlines, bounds)[
        arrays.bounds_to_segment_ids(text_bounds)
    ]
    line_numbers = (
        np.searchsorted(newlines, words.starts[line_starts]) - newlines_before_text
    )
    lines = pa.StructArray.from_arrays(
        [
            hashes.view(np.int64),
            line_numbers.astype(np.int32),
            word_counts.astype(np.int32),
        ],
        ["line", "number", "words"],
    )
    return pa.ListArray.from_arrays(text_bounds.astype(np.int32), lines)
