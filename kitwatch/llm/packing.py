"""Sequence packing: concatenate all documents' tokens and split them into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, rpad, transform

from kitwatch.llm import arrays
from kitwatch.llm.documents import select_texts
from kitwatch.llm.tokens import (
    TOKEN_DTYPE,
    Encoder,
    get_default_tokenizer_path,
    load_tokenizer,
    get_token_widths,
)
from kitwatch.runtime import stage

SEQUENCE_LENGTH = 1024

_SLICE_BYTES = 4 << 20

_TOKENIZED_SCHEMA = (
    "doc_id long, part int, local_offset long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, doc_offset long, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    A piece contains ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and
    stored in ``ids`` (see ``TOKEN_DTYPE``). It is placed at ``offset`` in sequence ``sequence_id``.
    Every document ends with ``end_id``. All sequences but the last are full, and input order is
    preserved.

    The first pass tokenizes and counts tokens within each partition. Prefix sums over the partition
    totals then give each document its global ``doc_offset``, and the second pass splits documents
    into pieces. Tokens are never shuffled. The first pass is materialized, so offsets stay stable
    across task retries.

    Null and empty texts produce only ``end_id``; long texts span as many sequences as needed.
    Rows with null or duplicate ids are packed too, and can be distinguished by ``doc_offset``.
    Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer = load_tokenizer(tokenizer_file or get_default_tokenizer_path())
    tokenizer_state = {"tokenizer": tokenizer, "widths": get_token_widths(tokenizer)}
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_state)
    tokenized = stage(
        select_texts(docs).mapInArrow(
            partial(_tokenize, shared, end_id), _TOKENIZED_SCHEMA
        )
    )
    # One row per partition, regardless of the number of documents.
    partition_offsets = (
        tokenized.groupBy("part")
        .agg(F.sum("doc_tokens").alias("total"))
        .withColumn(
            "part_offset", F.sum("total").over(Window.orderBy("part")) - col("total")
        )
    )
    return (
        tokenized.join(broadcast(partition_offsets), "part")
        .selectExpr("doc_id", "part_offset + local_offset AS doc_offset", "ids")
        .mapInArrow(partial(_split_into_pieces, sequence_length), _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and piece ``boundaries``.

    Pieces with a null ``doc_id`` keep their position. Other columns are ignored, and empty input
    returns no rows.
    """
    padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    concatenated_ids = expr(
        "aggregate(pieces.ids, X'', (front, ids) -> concat(front, ids))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            expr(
                "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) pieces"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            rpad(
                concatenated_ids, sequence_length * TOKEN_DTYPE.itemsize, padding
            ).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _tokenize(
    shared: Broadcast, end_id: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    # Workers cache broadcast values between tasks, so storing the encoder there reuses its word cache.
    tokenizer_state = shared.value
    encoder = tokenizer_state.setdefault(
        "encoder", Encoder(tokenizer_state["tokenizer"], tokenizer_state["widths"])
    )
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        bounds += np.arange(len(bounds))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id, np.int32),
                "local_offset": token_offset + bounds[:-1],
                "doc_tokens": np.diff(bounds),
                "ids": arrays.segments_to_binary(ids, bounds),
            }
        )
        token_offset += len(ids)


def _split_into_pieces(
    sequence_length: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = arrays.flatten_bytes(batch["ids"])
        doc_lengths = np.diff(bounds) // TOKEN_DTYPE.itemsize
        doc_offsets = batch["doc_offset"].to_numpy()
        first_sequence_ids = doc_offsets // sequence_length
        piece_counts = (
            (doc_offsets + doc_lengths - 1) // sequence_length - first_sequence_ids + 1
        )
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        sequence_ids = arrays.concat_ranges(first_sequence_ids, piece_counts)
        starts = np.maximum(doc_offsets[doc_indices], sequence_ids * sequence_length)
        ends = np.minimum(
            (doc_offsets + doc_lengths)[doc_indices],
            (sequence_ids + 1) * sequence_length,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_offset": doc_offsets[doc_indices],
                "doc_tokens": doc_lengths[doc_indices],
                "start": starts - doc_offsets[doc_indices],
                "length": ends - starts,
                "sequence_id": sequence_ids,
                "offset": starts % sequence_length,
                "ids": arrays.segments_to_binary(
                    data.view(TOKEN_DTYPE), arrays.lengths_to_bounds(ends - starts)
                ),
            }
        )
