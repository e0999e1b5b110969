"""Exact deduplication in stages: compare text length, then a prefix hash, then a full-text hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from flowatlas.llm.documents import (
    DOCUMENT_KEY,
    apply_filter_decisions,
    select_with_keys,
    text_or_empty,
)
from flowatlas.operators.sparse_joins import build_bloom_filter_condition
from flowatlas.storage import Workspace, materialize

PREFIX_CHARACTERS = 128

_FINGERPRINT_COLUMNS = ["length", "prefix_hash"]


def mark_duplicates(
    documents: DataFrame,
    carry: Sequence[Column | str] = (),
    prefix_characters: int = PREFIX_CHARACTERS,
) -> DataFrame:
    """Group rows by identical text and return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row.

    Texts are compared without normalization, and null is treated as empty. Exactly one row per group is kept:
    the one with the largest id, with ties broken arbitrarily. ``keep_id`` is null only if all ids in the group
    are null. The ``carry`` columns are evaluated on ``documents`` and appended to the output. No text is shuffled.
    """
    texts = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        struct("doc_id", *carry).alias("carried"),
    )
    fingerprinted = texts.withColumns(
        {
            "length": octet_length("text"),
            "prefix_hash": xxhash64(substring("text", 1, prefix_characters)),
        }
    )
    is_candidate = _is_duplicate_candidate(fingerprinted.select(*_FINGERPRINT_COLUMNS))
    digest = when(is_candidate, unhex(sha2("text", 256)))
    # These ids distinguish identical rows. Materializing them keeps them stable across task retries.
    row_no = monotonically_increasing_id().alias("row_no")
    rows = materialize(
        fingerprinted.select("doc_id", row_no, digest.alias("digest"), "carried")
    )

    candidates = rows.filter("digest IS NOT NULL")
    # Groups are pre-aggregated before the shuffle and materialized, so AQE can split a skewed group in the join.
    aggregates = F.max(struct("doc_id", "row_no")).alias("keeper"), count("*").alias(
        "group_size"
    )
    groups = materialize(candidates.groupBy("digest").agg(*aggregates))
    marked_candidates = candidates.join(groups, "digest").selectExpr(
        "* EXCEPT (keeper)",
        "keeper.doc_id AS keep_id",
        "row_no = keeper.row_no AS kept",
    )
    unique_rows = rows.filter("digest IS NULL").selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )
    marked = marked_candidates.unionByName(unique_rows)
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "carried.* EXCEPT (doc_id)"
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate ``documents`` by text, keeping the row that :func:`mark_duplicates` selects from each group."""
    duplicates = mark_duplicates(
        select_with_keys(documents), carry=DOCUMENT_KEY
    ).filter("group_size > 1")
    return apply_filter_decisions(
        documents,
        materialize(
            duplicates.groupBy(*DOCUMENT_KEY).agg(bool_or("kept").alias("stays"))
        ),
    )


def _is_duplicate_candidate(fingerprints: DataFrame) -> Column:
    """Build a Bloom filter predicate that matches every row sharing both its length and prefix hash with another."""
    with Workspace(fingerprints.sparkSession) as workspace:
        fingerprints = workspace.store(fingerprints)
        repeated_lengths = workspace.store(
            fingerprints.groupBy("length").count().filter("count > 1")
        )
        # Filter to avoid skew: a join would shuffle all copies of a text to one task before they are counted.
        same_length = fingerprints.filter(
            build_bloom_filter_condition(repeated_lengths, ["length"])
        )
        return build_bloom_filter_condition(
            workspace.store(
                same_length.groupBy(*_FINGERPRINT_COLUMNS).count().filter("count > 1")
            ),
            _FINGERPRINT_COLUMNS,
        )
