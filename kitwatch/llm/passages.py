"""Substring deduplication: find and remove exact or approximate repeats of earlier text.

Shared k-mer seeds are joined and chained into candidates, as described in the ``leads`` module.
Each candidate is joined with an excerpt of its source, and its chains are aligned and extended word
by word, so every passage is verified against the actual texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
)

from kitwatch.llm import arrays, chaining
from kitwatch.llm.documents import DOC_KEY, doc_id_from_key, key_columns, select_texts
from kitwatch.llm.excerpts import SOURCE_KEY, with_excerpts
from kitwatch.llm.leads import EPSILON, RepeatConfig, find_candidates
from kitwatch.llm.seeds import CODEC, eager_shuffle_cleanup
from kitwatch.runtime import StagingScope, stage

_PAIR_KEY = [*DOC_KEY, *SOURCE_KEY]
_PASSAGE_COLUMNS = (
    "start",
    "end",
    "source_start",
    "source_end",
    "first_word",
    "words",
    "edits",
)


def find_repeated_passages(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return one row per passage in ``doc_id`` that repeats an earlier passage in ``source_id``.

    ``start``, ``end``, ``source_start`` and ``source_end`` are code point offsets, with exclusive
    ends. The passage spans ``words`` words starting at ``first_word``, with ``edits`` word edits.
    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document.
    Matching ignores ASCII case and treats all whitespace as equivalent. Passages may overlap, but
    none is contained in another.

    Null and empty texts have no passages, and long texts are never truncated. Null ids sort last,
    and ties on id are broken by a hash of the text. Rows with the same id and text are treated as
    one document. Other columns are ignored, and empty input returns no rows.
    """
    passages = _find_passages(_select_keyed_texts(docs), repeats)
    return passages.select(
        doc_id_from_key("doc").alias("doc_id"), "source_id", *_PASSAGE_COLUMNS
    )


def remove_repeated_passages(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_words`` and ``passages``.

    Removes the passages reported by :func:`find_repeated_passages`, so the first occurrence of each
    is kept. Texts without repeated passages, including nulls, are returned unchanged.
    """
    keyed_docs = _select_keyed_texts(docs)
    passages_by_doc = (
        _find_passages(keyed_docs, repeats)
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(struct(*_PASSAGE_COLUMNS, "source_id"))).alias(
                "passages"
            )
        )
    )
    docs_with_passages = keyed_docs.join(passages_by_doc, DOC_KEY, "left").select(
        doc_id_from_key("doc").alias("doc_id"),
        "text",
        lit(0).cast("long").alias("removed_words"),
        coalesce("passages", array()).alias("passages"),
    )
    return docs_with_passages.mapInArrow(_remove_passages, docs_with_passages.schema)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(*key_columns(), "text")


def _find_passages(keyed_docs: DataFrame, repeats: RepeatConfig) -> DataFrame:
    spark = keyed_docs.sparkSession
    schema = ", ".join(f"{name} long" for name in (*_PAIR_KEY, *_PASSAGE_COLUMNS))
    with eager_shuffle_cleanup(spark), StagingScope(spark) as staging:
        with StagingScope(spark, CODEC) as seed_staging:
            candidates = staging.stage(
                find_candidates(keyed_docs, repeats, seed_staging)
            )
        passages = stage(
            with_excerpts(candidates, keyed_docs).mapInArrow(
                partial(_align_candidates, repeats), schema
            )
        )
    end_word = col("first_word") + col("words")
    preceding_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("first_word", desc("words"), "edits", "source_doc", "source_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn(
            "reached", coalesce(F.max(end_word).over(preceding_window), lit(0))
        )
        .filter(end_word > col("reached"))
        .withColumn("source_id", doc_id_from_key("source_doc"))
    )


def _tokenize_with_offsets(
    texts: pa.Array,
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield each text's word hashes and the words' start and end offsets in code points."""
    for batch in arrays.rebatch_by_text_size([pa.record_batch({"text": texts})]):
        data, bounds = arrays.flatten_bytes(pc.ascii_lower(batch["text"]))
        words = arrays.split_words(data, bounds)
        to_code_points = partial(arrays.code_point_offsets, data)
        starts, ends, text_offsets = map(
            to_code_points, (words.starts, words.ends, bounds)
        )
        for word_slice, text_offset in zip(
            map(slice, words.bounds[:-1], words.bounds[1:]), text_offsets
        ):
            yield words.hashes[word_slice].tolist(), starts[
                word_slice
            ] - text_offset, ends[word_slice] - text_offset


def _align_candidates(
    repeats: RepeatConfig, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        candidates = zip(
            requests.drop_columns(["excerpt"]).to_pylist(),
            _tokenize_with_offsets(requests["excerpt"]),
        )
        candidate_counts = batch["requests"].value_lengths().to_pylist()
        rows = []
        for tokenized_doc, count in zip(
            _tokenize_with_offsets(batch["text"]), candidate_counts
        ):
            text, starts, ends = tokenized_doc
            for candidate, excerpt in islice(candidates, count):
                pair_key = [candidate[name] for name in _PAIR_KEY]
                excerpt_offset = candidate["origin"]
                if pair_key[:2] == pair_key[2:]:
                    excerpt, excerpt_offset = tokenized_doc, 0
                source, source_starts, source_ends = excerpt
                for passage in _align_chains(
                    candidate["chains"], text, source, repeats
                ):
                    doc_span = starts[passage.start], ends[passage.end - 1]
                    source_span = (
                        source_starts[passage.source],
                        source_ends[passage.source_end - 1],
                    )
                    word_range = passage.start, passage.end - passage.start
                    rows.append(
                        (
                            *pair_key,
                            *doc_span,
                            *np.add(source_span, excerpt_offset),
                            *word_range,
                            passage.edits,
                        )
                    )
        column_names = [*_PAIR_KEY, *_PASSAGE_COLUMNS]
        columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
        yield pa.record_batch(list(columns.copy()), column_names)


def _align_chains(
    chains: list[list[dict]], text: list[int], source: list[int], repeats: RepeatConfig
) -> Iterator[chaining.Passage]:
    """Align chains best first, skipping any that are covered by passages already found."""
    covered = np.zeros(len(text), bool)
    for raw_chain in chains:
        chain = [chaining.Match(**match) for match in raw_chain]
        if covered[chain[0].start : chain[-1].end].all():
            continue
        for alignment in chaining.align(
            chain, text, source, repeats.min_identity - EPSILON
        ):
            if covered[alignment.start : alignment.end].all():
                continue
            if passage := _find_best_extension(alignment, text, source, repeats):
                covered[passage.start : passage.end] = True
                yield passage


def _find_best_extension(
    alignment: chaining.Passage,
    text: list[int],
    source: list[int],
    repeats: RepeatConfig,
) -> chaining.Passage | None:
    """Return the valid extension of ``alignment`` that maximizes matches minus edits, if any."""
    extensions = (
        extension
        for extension in chaining.iter_passage_extensions(
            alignment, text, source, repeats.margin
        )
        if (num_words := extension.end - extension.start) >= repeats.min_words
        and extension.edits <= repeats.most_edits(num_words)
    )
    return max(
        extensions,
        key=lambda passage: passage.end - passage.start - 2 * passage.edits,
        default=None,
    )


def _remove_passages(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        has_passages = pc.greater(batch["passages"].value_lengths(), 0)
        yield batch.filter(pc.invert(has_passages))
        rows = batch.filter(has_passages).to_pylist()
        for row in rows:
            parts, char_cursor, word_cursor = [], 0, 0
            for passage in row["passages"]:
                parts.append(row["text"][char_cursor : passage["start"]])
                end_word = max(word_cursor, passage["first_word"] + passage["words"])
                row["removed_words"] += end_word - max(
                    word_cursor, passage["first_word"]
                )
                char_cursor = max(char_cursor, passage["end"])
                word_cursor = end_word
            row["text"] = "".join(parts) + row["text"][char_cursor:]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)
