"""Queries that run each operator with standard settings on a directory of corpus tables, given ``(spark, data_dir)``.

Large values, such as token ids or deduplicated text, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, length, sha2

from flowatlas.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    jaccard_join,
    language_id,
    packing,
    page_layouts,
    secret_scan,
    substring_dedup,
    token_counts,
    toxicity,
)
from flowatlas.llm.documents import read_table, text_or_empty
from flowatlas.llm.tokenizing import Tokenizer
from flowatlas.storage import new_temp_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` into 4096-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_and_split(
        documents, Tokenizer.read(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return packing.pack(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are excluded from training and marked ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    predictions = language_id.identify(
        documents, language_id.train(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating 100-byte substrings, keeping the first occurrence."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a severity model on the grades in the ``toxic`` column of the ``labels`` table."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity severity of every document, including unlabelled ones."""
    return toxicity.score(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of those matches, and the ``spans`` of all secrets."""
    kinds = [rule.kind for rule in secret_scan.RULES]

    def format_spans(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return secret_scan.scan(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('filter(secrets, s -> s.entropy IS NULL)')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page with a model trained on synthetic page layouts."""
    extractor = html_extraction.train(page_layouts.generate_labelled_pages())
    texts = html_extraction.extract(read_table(spark, data_dir, "pages"), extractor)
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document. Reuse the same ``cache_dir`` to tokenize only new texts."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = Tokenizer.read(COUNTING_TOKENIZER)
    counts = token_counts.count_tokens(
        documents, tokenizer, cache_dir or new_temp_path(spark, "token-counts")
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return exact_dedup.mark_duplicates(
        read_table(spark, data_dir, "documents"), carry=[digest]
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), count_links=True
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain text from an item in the ``benchmark`` table."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.mark_contaminated(documents, benchmark)
