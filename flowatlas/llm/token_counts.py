"""Count tokens using a cache keyed by content hash, so each text is encoded only once per tokenizer."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, first, lit, octet_length

from flowatlas.llm.batches import broadcast, map_texts
from flowatlas.llm.documents import valid_utf8_text, text_or_empty
from flowatlas.llm.tokenizing import ENCODING_CHUNK_BYTES, Tokenizer
from flowatlas.nested import with_columns_once
from flowatlas.operators.sparse_joins import build_bloom_filter_condition
from flowatlas.storage import (
    SharedPath,
    Workspace,
    create_empty_df,
    escape_glob,
    materialize,
)

CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes``, ``n_tokens``, and whether the count was ``cached``.

    The Parquet table at ``cache_dir`` stores counts keyed by the SHA-256 of the normalized text and the tokenizer
    digest. Each distinct cache miss is encoded once and appended. Normalization replaces null with an empty string
    and repairs invalid UTF-8; if ``normalize`` is given, it is applied next and its output is counted. Duplicate
    rows and null ids are counted as usual. An interrupted run leaves only valid entries, and duplicate entries
    are harmless.
    """
    spark = documents.sparkSession
    text = normalize(valid_utf8_text()) if normalize else valid_utf8_text()
    texts = documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    texts = with_columns_once(texts, content="unhex(sha2(text, 256))")
    doc_hashes = materialize(texts.drop("text"))
    tokenizer_digest = lit(tokenizer.digest)

    with Workspace(spark) as workspace:
        cache_keys = (
            doc_hashes.groupBy("content")
            .agg(count("*").alias("copies"))
            .withColumn("tokenizer", tokenizer_digest)
        )
        lookup_results = cache_keys.join(
            read_cache(spark, cache_dir), ["content", "tokenizer"], "left"
        )
        lookup_results = workspace.store(
            lookup_results.select("content", "copies", "n_tokens").distinct()
        )
        misses = _distinct_cache_misses(texts.select("content", "text"), lookup_results)
        new_counts = workspace.store(
            misses.select("content", _token_count(spark, tokenizer).alias("n_tokens"))
        )
        new_counts.withColumn("tokenizer", tokenizer_digest).write.partitionBy(
            "tokenizer"
        ).mode("append").parquet(cache_dir)
        hits = lookup_results.filter("n_tokens IS NOT NULL").selectExpr(
            "content", "n_tokens", "true AS cached"
        )
        counts = materialize(
            hits.unionByName(new_counts.withColumn("cached", lit(False)))
        )
    return doc_hashes.join(counts, "content").drop("content")


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read the cache entries, or return an empty DataFrame if the cache does not exist yet."""
    if not SharedPath(spark, cache_dir).exists():
        return create_empty_df(spark, CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(escape_glob(cache_dir))


def _distinct_cache_misses(texts: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Return one row of ``texts`` for each content hash without a cached count.

    Most rows are either cache hits or unique misses, and Bloom filters resolve both during the scan. Only
    the remaining rows are shuffled, after map-side deduplication.
    """
    misses = lookup_results.filter("n_tokens IS NULL")
    is_ambiguous = build_bloom_filter_condition(
        lookup_results.filter("n_tokens IS NOT NULL OR copies > 1"), ["content"]
    )
    candidates = texts.filter(
        is_ambiguous & build_bloom_filter_condition(misses, ["content"])
    )
    deduplicated = candidates.groupBy("content").agg(first("text").alias("text"))
    return texts.filter(~is_ambiguous).unionByName(
        deduplicated.join(misses.select("content"), "content")
    )


def _token_count(spark: SparkSession, tokenizer: Tokenizer) -> Column:
    tokenizer_bc = broadcast(spark, tokenizer)
    return map_texts(
        col("text"),
        lambda texts: pa.array(tokenizer_bc.value.encode(texts).lengths),
        "long",
        ENCODING_CHUNK_BYTES,
    )
