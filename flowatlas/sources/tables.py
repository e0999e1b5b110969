"""Schemas and readers for the input tables: delivered XML files (one per row) and the conversion request queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowatlas.storage import escape_glob

_DELIVERY_SCHEMA = (
    "repository string, file_path string, exported_at timestamp, received_at timestamp"
)

SCHEMAS = {
    "exports_a": f"export_id bigint, {_DELIVERY_SCHEMA}, workflow_id bigint, xml string",
    "exports_b": f"export_id bigint, {_DELIVERY_SCHEMA}, xml string",
    "workflow_exports": f"workflow_id bigint, {_DELIVERY_SCHEMA}, xml string",
    "run_requests": (
        "request_id bigint, dialect string, export_id bigint, bundle_name string, requested_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema. Files are parsed in the task that reads them."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        escape_glob(f"{data_dir}/{table_name}.parquet")
    )


def stream_table(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files of ``table_name`` as they arrive in ``input_dir``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
