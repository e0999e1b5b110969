"""Command-line entry point: ``python -m flowatlas.llm <query> <tables> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flowatlas.llm import queries

QUERIES = (
    queries.main_texts,
    queries.predicted_languages,
    queries.toxicity_grades,
    queries.secret_findings,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write one query's whole result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        "python -m flowatlas.llm", description=main.__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and the other input tables"
    )
    parser.add_argument("output", help="new folder to write to")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    )
    queries_by_name[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
