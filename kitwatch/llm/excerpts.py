"""Join each text with the source excerpts that it needs to be compared with."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, collect_list, count, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from kitwatch.llm import arrays
from kitwatch.llm.documents import DOC_KEY
from kitwatch.runtime import stage

SOURCE_KEY = ["source_doc", "source_digest"]

# To limit skew, each source's requests are hashed into shards of about this size.
_REQUESTS_PER_SHARD = 1024


def with_excerpts(requests_df: DataFrame, keyed_docs_df: DataFrame) -> DataFrame:
    """Return one row per document and ``pack``, with its ``DOC_KEY``, ``text`` and ``requests``.

    A request specifies a document, a ``SOURCE_KEY``, and a word range ``[low, high)`` in that
    source. It is returned with those words as ``excerpt`` and their starting code point offset as
    ``origin``. The caller must assign packs so that each pack's excerpts fit in one row.

    A source is read once per shard of its requests, and a document once per pack. This avoids
    copying a long text for every candidate pair, and keeps row size independent of the pair count.
    """
    requests_agg = collect_list(struct(*requests_df.columns)).alias("requests")
    skewed_sources_df = (
        requests_df.groupBy(*SOURCE_KEY)
        .agg(ceil(count("*") / _REQUESTS_PER_SHARD).alias("shares"))
        .filter("shares > 1")
    )
    excerpt_schema = (
        StructType(list(requests_df.schema))
        .add("origin", "long")
        .add("excerpt", "string")
    )
    return (
        requests_df.join(stage(skewed_sources_df), SOURCE_KEY, "left")
        .groupBy(*SOURCE_KEY, pmod(xxhash64(*DOC_KEY), "shares").alias("share"))
        .agg(requests_agg)
        .join(
            keyed_docs_df.withColumnsRenamed(dict(zip(DOC_KEY, SOURCE_KEY))), SOURCE_KEY
        )
        .mapInArrow(_extract_excerpts, excerpt_schema)
        .groupBy(*DOC_KEY, "pack")
        .agg(collect_list(struct(*excerpt_schema.names)).alias("requests"))
        .join(keyed_docs_df, DOC_KEY)
    )


def _extract_excerpts(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        data, bounds = arrays.flatten_bytes(batch["text"])
        word_starts, word_ends = arrays.word_ranges(data, bounds)
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        text_starts = bounds[
            arrays.bounds_to_segment_ids(batch["requests"].offsets.to_numpy())
        ]
        word_offsets = np.searchsorted(word_starts, text_starts)
        excerpt_starts = word_starts[word_offsets + requests["low"].to_numpy()]
        excerpt_ends = word_ends[word_offsets + requests["high"].to_numpy() - 1]
        char_offsets = arrays.code_point_offsets(
            data, np.stack([text_starts, excerpt_starts])
        )
        requests = requests.append_column(
            "origin", pa.array(char_offsets[1] - char_offsets[0])
        )
        for row_slice in arrays.slice_by_size(excerpt_ends - excerpt_starts):
            excerpts = [
                data[start:end].tobytes()
                for start, end in zip(
                    excerpt_starts[row_slice], excerpt_ends[row_slice]
                )
            ]
            yield requests[row_slice].append_column(
                "excerpt", pa.array(excerpts, pa.string())
            )
