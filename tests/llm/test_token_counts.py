from collections import Counter

import tokenizers
from pyspark.sql.functions import lit, lower

from flowatlas.llm import queries
from flowatlas.llm.token_counts import count_tokens, read_cache
from flowatlas.llm.tokenizing import Tokenizer
from tests.llm.texts import EDGE_CASE_ROWS, collect_row_counts, create_documents_df


def compute_expected_counts(rows, tokenizer):
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    return Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    )


def test_each_distinct_text_is_encoded_once_per_tokenizer(spark, tmp_path):
    cache_path = str(tmp_path / "cache[1]")
    n_distinct = len({text or "" for _, text in EDGE_CASE_ROWS})
    byte_tokenizer = Tokenizer.read("byte_bpe_50k.json")
    word_tokenizer = Tokenizer.read("word_bpe_49k.json")
    new_rows = [
        (100, "fresh text"),
        *((doc_id, "many copies") for doc_id in range(200, 700)),
    ]

    for rows, tokenizer, expected_hits, expected_entries in [
        ([], byte_tokenizer, 0, 0),
        (EDGE_CASE_ROWS, byte_tokenizer, 0, n_distinct),
        (
            EDGE_CASE_ROWS + new_rows,
            byte_tokenizer,
            len(EDGE_CASE_ROWS),
            n_distinct + 2,
        ),
        (new_rows, word_tokenizer, 0, n_distinct + 4),
    ]:
        counts_df = count_tokens(
            create_documents_df(spark, rows), tokenizer, cache_path
        )
        assert collect_row_counts(
            counts_df, "doc_id", "n_bytes", "n_tokens"
        ) == compute_expected_counts(rows, tokenizer)
        assert counts_df.filter("cached").count() == expected_hits
        assert read_cache(spark, cache_path).count() == expected_entries


def test_uses_cached_counts_without_fan_out_from_duplicate_entries(spark, tmp_path):
    tokenizer = Tokenizer.read("byte_bpe_50k.json")
    cache_path = str(tmp_path / "cache")
    cache_entries_df = spark.range(2).selectExpr(
        "unhex(sha2('text', 256)) AS content", "77L AS n_tokens"
    )
    cache_entries_df.withColumn("tokenizer", lit(tokenizer.digest)).write.partitionBy(
        "tokenizer"
    ).parquet(cache_path)
    counts_df = count_tokens(
        create_documents_df(spark, [(1, "text"), (2, "TEXT")]),
        tokenizer,
        cache_path,
        normalize=lower,
    )
    assert collect_row_counts(counts_df) == Counter(
        [(1, 4, 77, True), (2, 4, 77, True)]
    )


def test_query_matches_reference_tokenizer(spark, corpus_dir, corpus):
    result_df = queries.document_token_counts(spark, corpus_dir)
    expected = compute_expected_counts(corpus, Tokenizer.read("byte_bpe_50k.json"))
    assert result_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert collect_row_counts(result_df) == Counter(
        (*row, row[2] > 1024) for row in expected
    )
