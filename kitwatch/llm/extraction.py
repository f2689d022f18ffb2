"""Extract the main text of web pages using the line-block distribution algorithm.

With its markup stripped, a page is a sequence of mostly short or blank lines. The text length in a
sliding window over those lines rises sharply where body text begins and drops to zero where it
ends. Each such range is a dense region, and the one with the most text is taken as the article.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from kitwatch.llm import arrays
from kitwatch.llm.markup import Line, strip_markup
from kitwatch.runtime import ensure_scan_parallelism

_EXTRACTED_SCHEMA = "page_id long, url string, text string, n_blocks int"


@dataclass(frozen=True)
class LineBlockConfig:
    """Parameters for detecting dense text regions in a page's lines."""

    # Sliding window size in lines. This many consecutive blank lines end a region.
    window: int = 3
    # Minimum characters in a window for a dense region, capped at the page's largest window sum.
    surge: int = 80
    # Score multiplier for regions with a headline, so they outrank longer comment sections below.
    headline_weight: float = 4.0

    def __post_init__(self) -> None:
        if self.window < 1 or self.surge < 1 or self.headline_weight <= 0:
            raise ValueError("window, surge and headline_weight must be positive")


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Extract the main ``text`` from each row's ``html``, with ``page_id``, ``url`` and ``n_chars``.

    The text is the article's ``n_blocks`` blocks in page order, headline included, joined by single
    spaces. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are excluded. If a page has an article or main element, the search is limited to it.
    Ties between regions go to the first.

    A null or empty page, or one without an article, yields empty text. Long pages are not
    truncated, and invalid UTF-8 becomes the replacement character. Rows are processed independently
    without a shuffle, so duplicate rows and null ids and URLs are preserved. Other columns are
    ignored, and empty input returns no rows.
    """
    html = coalesce(make_valid_utf8(col("html").cast("string")), lit(""))
    html_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), html.alias("text")
    )
    text_df = ensure_scan_parallelism(html_df).mapInArrow(
        partial(_extract_batches, blocks), _EXTRACTED_SCHEMA
    )
    return text_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_blocks"
    )


def find_dense_regions(
    line_lengths: np.ndarray, page_bounds: np.ndarray, blocks: LineBlockConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) line index of each dense region.

    ``line_lengths`` covers several concatenated pages, each ending in a window of blank lines.
    A region starts where the window sum becomes nonzero, so it includes short opening lines.
    """
    prefix_sums = arrays.lengths_to_bounds(line_lengths)
    window_sums = (
        prefix_sums[1:]
        - prefix_sums[np.maximum(np.arange(1, len(prefix_sums)) - blocks.window, 0)]
    )
    edges = np.flatnonzero(np.diff(window_sums > 0, prepend=False))
    rising_edges = edges[::2]
    falling_edges = edges[1::2]
    thresholds = np.minimum(
        arrays.reduce_segments(np.maximum, window_sums, page_bounds), blocks.surge
    )
    peaks = np.maximum.reduceat(window_sums, rising_edges)
    is_dense = (
        peaks >= thresholds[np.searchsorted(page_bounds, rising_edges, "right") - 1]
    )
    return rising_edges[is_dense], falling_edges[is_dense] - blocks.window + 1


def _extract_batches(
    blocks: LineBlockConfig, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        pages = [
            _filter_top_priority_lines(strip_markup(html, blocks.window))
            for html in batch["text"].to_pylist()
        ]
        articles = list(_extract_articles(pages, blocks))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array([" ".join(texts) for texts in articles], pa.string()),
                "n_blocks": pa.array(map(len, articles), pa.int32()),
            }
        )


def _filter_top_priority_lines(lines: list[Line]) -> list[Line]:
    top_priority = max((line.standing for line in lines), default=0)
    return [line for line in lines if line.standing == top_priority]


def _extract_articles(
    pages: list[list[Line]], blocks: LineBlockConfig
) -> Iterator[list[str]]:
    """Yield each page's article blocks, concatenating all pages for one vectorized pass."""
    page_separator = Line("", blocks.window, None, 0, False)
    lines = list(chain.from_iterable((*page, page_separator) for page in pages))
    positions = np.cumsum([line.blanks + 1 for line in lines]) - 1
    line_lengths = np.zeros(positions[-1] + 1, np.int64)
    line_lengths[positions] = [len(line.text) for line in lines]
    page_bounds = np.append(
        0, positions[np.cumsum([len(page) + 1 for page in pages]) - 1] + 1
    )

    starts, ends = find_dense_regions(line_lengths, page_bounds, blocks)
    regions = list(map(slice, *np.searchsorted(positions, [starts, ends]).tolist()))
    region_bounds = np.searchsorted(starts, page_bounds).tolist()
    for page_slice in map(slice, region_bounds, region_bounds[1:]):
        yield [
            line.text
            for line in lines[_select_main_region(lines, regions[page_slice], blocks)]
        ]


def _select_main_region(
    lines: list[Line], regions: list[slice], blocks: LineBlockConfig
) -> slice:
    """Return the top-scoring region, extended to span all regions with the same ``strand``.

    This keeps an article intact when an advert or image interrupts it.
    """
    if len(regions) < 2:
        return regions[0] if regions else slice(0)

    def score_region(region: slice) -> float:
        factor = (
            blocks.headline_weight
            if any(line.is_headline for line in lines[region])
            else 1
        )
        return factor * sum(len(line.text) for line in lines[region])

    def get_group_key(region: slice) -> object:
        return max(lines[region], key=lambda line: len(line.text)).strand

    main_key = get_group_key(max(regions, key=score_region))
    main_regions = [region for region in regions if get_group_key(region) == main_key]
    return slice(main_regions[0].start, main_regions[-1].stop)
