from collections import Counter, defaultdict

import pytest

from flowatlas.llm import exact_dedup, queries
from flowatlas.llm.definitions import EXACT_DUPLICATES_SQL
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    sql_row_counts,
    generate_text,
    create_documents_df,
)

SHARED_PREFIX = generate_text(100, "start")
# Cover each refinement stage: texts that differ in length, prefix or last byte, plus exact duplicates.
NEAR_DUPLICATES = list(
    enumerate(
        [
            *(SHARED_PREFIX + suffix for suffix in ("", "a", "b", "a", " ")),
            "x" + SHARED_PREFIX,
            SHARED_PREFIX.upper(),
        ],
        20,
    )
)
SKEWED_ROWS = [
    (doc_id, "copy" if doc_id % 3 else generate_text(5, doc_id))
    for doc_id in range(3000)
]


def compute_expected_duplicate_flags(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + NEAR_DUPLICATES, SKEWED_ROWS, []],
    ids=["odd", "hot", "empty"],
)
def test_mark_duplicates_matches_grouping_by_full_text(spark, rows):
    assert collect_row_counts(
        exact_dedup.mark_duplicates(create_documents_df(spark, rows))
    ) == compute_expected_duplicate_flags(rows)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + NEAR_DUPLICATES, []], ids=["odd", "empty"]
)
def test_drop_duplicates_keeps_one_unmodified_row_per_text(spark, rows):
    documents = create_documents_df(spark, rows)
    deduplicated_df = exact_dedup.drop_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert collect_row_counts(deduplicated_df) <= collect_row_counts(documents)
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in compute_expected_duplicate_flags(rows).elements() if row[3]
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.exact_duplicates(spark, corpus_dir)
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert collect_row_counts(result) == sql_row_counts(
        EXACT_DUPLICATES_SQL, corpus_dir
    )
