"""Tests for joins that prefilter rows with a Bloom filter."""

import pytest

from flowatlas.operators.sparse_joins import (
    build_bloom_filter_condition,
    bloom_filter_join,
)
from tests.rows import assert_rows_equal


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_unless_saturated(
    spark,
):
    probe_df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    assert (
        probe_df.filter(build_bloom_filter_condition(keys_df, ["id"])).count() < 11_000
    )
    for max_words in (1, 100, 10_000):
        assert (
            keys_df.filter(
                build_bloom_filter_condition(keys_df, ["id"], max_words)
            ).count()
            == 10_000
        )
    assert (
        probe_df.filter(build_bloom_filter_condition(keys_df.limit(0), ["id"])).count()
        == 0
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_bloom_filter_join_matches_regular_join(spark, how):
    left_df = spark.range(5000).selectExpr("id", "nullif(id % 2000, 0) AS key")
    right_df = spark.range(600).selectExpr(
        "nullif(id % 500 * 3, 0) AS key", "id AS other"
    )
    assert_rows_equal(
        bloom_filter_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, ["key"], how).collect(),
    )
