import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from flowatlas.llm import jaccard_join, queries
from flowatlas.llm.batches import RaggedArray
from flowatlas.llm.definitions import NEAR_DUPLICATES_SQL
from flowatlas.llm.set_join import SetJoin
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    sql_row_counts,
    apply_random_edits,
    generate_text,
    create_documents_df,
    words,
)


def cluster_brute_force(rows, size=5, percent=80):
    """Return each row's ID, distinct shingle count, minimum ID in its connected component and link count."""
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[start : start + size])
                for start in range(max(len(tokens) - size + 1, 1))
                if tokens
            }
        )
    adjacency = [
        [
            b
            for b, right in enumerate(shingle_sets)
            if a != b
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ]
        for a, left in enumerate(shingle_sets)
    ]
    result = []
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - visited
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        result.append(
            (doc_id, len(shingle_sets[index]), component_id, len(adjacency[index]))
        )
    return result


def make_near_duplicate_corpus():
    """Build two related near-duplicate groups with varying edit counts, a chain of cumulative edits, and texts sharing a footer."""
    base = generate_text(150, "base")
    footer = generate_text(80, "footer")
    variant = apply_random_edits(base, 4, "cousin")
    chain = [generate_text(120, "chain")]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [
        apply_random_edits(base if i % 3 else variant, i % 7, i) for i in range(240)
    ]
    texts += chain + [
        f"{generate_text(i % 25, f'head {i}')} {footer}" for i in range(60)
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


# The first two rows share 8 of 10 shingles, exactly meeting the threshold; the third falls below it against both.
THRESHOLD_WORDS = words(14, "tie")
THRESHOLD_ROWS = [
    (30, " ".join(THRESHOLD_WORDS)),
    (31, " ".join(THRESHOLD_WORDS[:12])),
    (32, " ".join(THRESHOLD_WORDS[3:])),
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + THRESHOLD_ROWS, []], ids=["odd", "empty"]
)
def test_edge_case_rows_match_brute_force(spark, rows):
    assert collect_row_counts(
        jaccard_join.cluster_near_duplicates(
            create_documents_df(spark, rows), count_links=True
        )
    ) == Counter(cluster_brute_force(rows))


@pytest.mark.parametrize("count_links", [True, False])
def test_chunking_large_groups_does_not_drop_or_duplicate_links(spark, count_links):
    rows = make_near_duplicate_corpus()
    clusters_df = jaccard_join.cluster_near_duplicates(
        create_documents_df(spark, rows), count_links=count_links, chunk_shingles=1500
    )
    assert collect_row_counts(clusters_df) == Counter(
        row[: 3 + count_links] for row in cluster_brute_force(rows)
    )


def test_custom_shingle_size_and_threshold(spark):
    rows = make_near_duplicate_corpus()[:120]
    clusters_df = jaccard_join.cluster_near_duplicates(
        create_documents_df(spark, rows),
        shingle_words=9,
        threshold=0.55,
        count_links=True,
    )
    assert collect_row_counts(clusters_df) == Counter(
        cluster_brute_force(rows, size=9, percent=55)
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS + THRESHOLD_ROWS)
    deduplicated_df = jaccard_join.drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    dropped_rows = collect_row_counts(
        documents_df, "doc_id", "text"
    ) - collect_row_counts(deduplicated_df, "doc_id", "text")
    assert dropped_rows == Counter(
        [
            (5, "ONE"),
            (6, generate_text(60, "repeated")),
            (None, generate_text(60, "repeated")),
            THRESHOLD_ROWS[1],
        ]
    )


@pytest.mark.parametrize("seed", range(5))
def test_links_from_derived_overlaps_match_brute_force(seed):
    rng = random.Random(seed)
    sets = [
        set(range(50, 110)) ^ set(rng.sample(range(110), rng.randint(0, 14)))
        for _ in range(400)
    ]
    sets.sort(key=len)
    sizes = np.array(list(map(len, sets)))
    join = SetJoin(
        RaggedArray.of_lengths(np.concatenate(list(map(sorted, sets))), sizes),
        sizes,
        Fraction(4, 5),
    )
    links = {
        (a, b)
        for a, neighbours in join.links(
            lambda _, candidates, positions: candidates >= 0
        )
        for b in neighbours
    }
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)]
    assert links == {
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert join.derived_overlaps > len(links) / 2


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.near_duplicates(spark, corpus_dir)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_row_counts(result_df) == sql_row_counts(
        NEAR_DUPLICATES_SQL, corpus_dir
    )
