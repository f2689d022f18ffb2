"""Round-trip tests for sequence packing, checked against the tokenizer's own output."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from kitwatch.llm import queries
from kitwatch.llm.packing import assemble_sequences, pack_documents
from kitwatch.llm.tokens import TOKEN_DTYPE, get_default_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import rows

_PARTS = [
    " ",
    " ",
    "\n",
    " ",
    " ",
    "é",
    "日",
    "a",
    "the",
    "'s",
    "'",
    "7",
    "!",
    "<|endoftext|>",
]
_PARTS += [".", ",", "×", "\n"]
EDGE_CASE_RECORDS = [
    (n, "".join(random.Random(n).choices(_PARTS, k=30))) for n in range(100, 200)
]


@pytest.mark.parametrize(
    ("vocabulary", "records"),
    [
        (
            "byte_bpe_50k.json",
            [(1, generate_text(1, 300)), *EDGE_CASE_RECORDS, *EDGE_CASE_ROWS],
        ),
        ("word_bpe_49k.json", EDGE_CASE_RECORDS),
    ],
)
def test_packing_round_trips_every_row_and_leaves_no_gaps(spark, vocabulary, records):
    path = str(Path(get_default_tokenizer_path()).with_name(vocabulary))
    pieces = pack_documents(
        create_documents_df(spark, records), path, sequence_length=64
    ).toArrow()
    ids_by_doc, global_offset = defaultdict(list), 0
    for piece in sorted(
        pieces.to_pylist(), key=lambda p: (p["sequence_id"], p["offset"])
    ):
        ids = ids_by_doc[piece["doc_id"], piece["doc_offset"], piece["doc_tokens"]]
        assert (piece["sequence_id"], piece["offset"]) == divmod(global_offset, 64)
        assert (
            piece["start"] == len(ids) and 0 < piece["length"] <= 64 - piece["offset"]
        )
        ids += np.frombuffer(piece["ids"], TOKEN_DTYPE).tolist()
        global_offset += piece["length"]

    encode = Tokenizer.from_file(path).encode
    expected = [
        (r[0], *encode(r[1] or "", add_special_tokens=False).ids, 0) for r in records
    ]
    assert Counter((key[0], *ids) for key, ids in ids_by_doc.items()) == Counter(
        expected
    )
    assert all(key[2] == len(ids) for key, ids in ids_by_doc.items())


def test_only_last_sequence_is_padded(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, [(7, "a b c d e")]), sequence_length=4, end_id=9
    )
    first, last = rows(assemble_sequences(pieces_df, 4, pad_id=1))
    assert (first[1], last[1]) == (4, 2)
    assert np.frombuffer(last[2], TOKEN_DTYPE).tolist()[1:] == [9, 1, 1]
    assert [tuple(boundary) for boundary in last[3]] == [(0, 7, 4, 2)]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack_documents(create_documents_df(spark, []))).collect()
        == []
    )


def test_packed_pieces_query_returns_checksum_per_piece(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    encode = Tokenizer.from_file(get_default_tokenizer_path()).encode
    ids_by_doc = {
        row["doc_id"]: np.array(
            [*encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for row in pq.read_table(dataset_dir / "documents.parquet").to_pylist()
    }
    pieces = queries.packed_pieces(spark, str(dataset_dir)).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    assert max(piece.offset + piece.length for piece in pieces) == 1024
