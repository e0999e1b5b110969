"""Extract the main text of web pages by scoring DOM nodes with boosted trees and keeping the best-scoring subtree."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from flowatlas.llm.batches import broadcast, map_texts
from flowatlas.llm.boosting import BoostedTrees
from flowatlas.llm.documents import valid_utf8_text
from flowatlas.llm.dom import LABEL_ATTRIBUTE
from flowatlas.llm.dom_features import MarkupScores, NodeArrays

# Limits on page count and page size for the training sample.
MAX_SAMPLE_PAGES = 1000
MAX_SAMPLE_PAGE_BYTES = 1 << 18

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class MainTextExtractor:
    leanings: MarkupScores
    trees: BoostedTrees

    def main_texts(self, pages: pa.Array) -> pa.Array:
        nodes = NodeArrays(pages.to_pylist())
        keep_mask = nodes.decode(self.trees.log_odds(nodes.features(self.leanings)))
        return pa.array(nodes.texts(keep_mask), pa.string())


def sample_labelled_pages(
    pages: DataFrame, max_pages: int = MAX_SAMPLE_PAGES
) -> list[str]:
    """Collect a deterministic, hash-based sample of up to ``max_pages`` labelled pages for :func:`train`."""
    html = pages.select(valid_utf8_text("html").alias("html"))
    labelled = html.filter(
        col("html").contains(LABEL_ATTRIBUTE)
        & (octet_length("html") <= MAX_SAMPLE_PAGE_BYTES)
    )
    return [
        row.html
        for row in labelled.orderBy(xxhash64("html")).limit(max_pages).collect()
    ]


def train(labelled_pages: list[str]) -> MainTextExtractor:
    """Train an extractor on pages where ``data-main-text="yes"`` marks the article and ``"no"`` nested boilerplate.

    Training pages can come from :func:`sample_labelled_pages`, :mod:`flowatlas.llm.page_layouts`, or both.
    """
    if not labelled_pages:
        raise ValueError("Training needs at least one labelled page.")
    nodes = NodeArrays(labelled_pages)
    markup_scores = MarkupScores.learn(nodes)
    return MainTextExtractor(
        markup_scores, BoostedTrees.fit(nodes.features(markup_scores), nodes.labels())
    )


def extract(pages: DataFrame, extractor: MainTextExtractor) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``, without a shuffle.

    Each block becomes one line, with character references decoded and whitespace collapsed. A single ``<br>``
    counts as whitespace, and two in a row end a block. Tags may be unclosed, unmatched or nested to any depth.
    Null or empty pages, and pages without main text, yield ''. Rows are processed independently, so duplicates
    and nulls do not affect other rows.
    """
    extractor_bc = broadcast(pages.sparkSession, extractor)
    text = map_texts(
        valid_utf8_text("html"),
        lambda html: extractor_bc.value.main_texts(html),
        "string",
        _CHUNK_BYTES,
    )
    return pages.select("page_id", "url", text.alias("text"))
