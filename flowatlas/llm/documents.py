"""Define document keys and apply filter decisions to a table of documents.

These rules apply to every operator in the package:

* Only ``doc_id`` and ``text`` are read. Other columns may have any name and content; reports omit
  them, and filters pass them through unchanged.
* Null text is treated as empty. Texts are never split, so each must fit in a task's memory.
* A report has one row per input row, so an empty table produces an empty report.
* Rows with the same id but different texts are different documents.
* A null id is reported as null. It sorts last and is never chosen over a non-null id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from flowatlas.nested import with_columns_once
from flowatlas.operators.sparse_joins import build_bloom_filter_condition
from flowatlas.storage import escape_glob

# Non-null composite key that identifies documents even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_key", "text_key"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, replacing null with ''."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so the text is safe to decode."""
    return make_valid_utf8(text_or_empty(column))


def select_with_keys(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as '') and ``extra_columns``, and add the :data:`DOCUMENT_KEY` columns."""
    selected = documents.select("doc_id", text_or_empty().alias("text"), *extra_columns)
    return with_columns_once(
        selected,
        doc_key=f"coalesce(bigint(doc_id), {2**63 - 1})",
        text_key="xxhash64(text, doc_id IS NULL)",
    )


def apply_filter_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` by a materialized table of decisions with at most one row per :data:`DOCUMENT_KEY`.

    Documents without a decision keep all their rows. The rest are deduplicated to one row if ``stays`` is true,
    and dropped otherwise. Only rows that pass a Bloom filter on the decision keys are shuffled, and a document's
    duplicates never have to be processed in a single task.
    """
    keyed_rows = select_with_keys(documents, struct("*").alias("row")).select(
        *DOCUMENT_KEY, "row"
    )
    might_have_decision = build_bloom_filter_condition(decisions, DOCUMENT_KEY)
    unmatched = (
        keyed_rows.filter(might_have_decision)
        .join(decisions, DOCUMENT_KEY, "left_anti")
        .union(keyed_rows.filter(~might_have_decision))
    )
    retained = keyed_rows.filter(might_have_decision).join(
        decisions.filter("stays"), DOCUMENT_KEY, "left_semi"
    )
    # Partitioning by the plain key would reuse the join's partitioning and stop adaptive query execution from splitting
    # skewed partitions. The struct forces a separate shuffle, to which each task writes only its first row per document.
    dedup_window = Window.partitionBy(struct(*DOCUMENT_KEY)).orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = retained.withColumn("nth", row_number().over(dedup_window)).filter(
        "nth = 1"
    )
    return deduplicated.select("row").union(unmatched.select("row")).select("row.*")
