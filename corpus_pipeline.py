"""Preprocess raw documents into packed training sequences.

Each stage consumes the previous stage's output. Labels and the benchmark are read from the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowatlas.llm import decontamination, exact_dedup, jaccard_join, queries, toxicity
from flowatlas.llm.documents import read_table
from flowatlas.storage import Workspace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each connected component."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per document segment."""
    return queries.packing_layout(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.free(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
