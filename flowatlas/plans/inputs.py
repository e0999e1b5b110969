"""Helpers for reading the input tables, and sets of mapping parts shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowatlas.sources import dialect_a, dialect_b, documents, workflows
from flowatlas.sources.tables import read_table

# Built-in queries produce the standard Main report, which limits paths to ten hops and excludes outgoing edges of
# any step named ``joiner1``. Operators, jobs and the CLI apply no such limits by default.
STANDARD_PATH_LIMITS = {"max_hops": 10, "edge_filter": "src != 'joiner1'"}

PORTS_A = ("transformations", "ports")
SETTINGS = ("transformations", "settings")
STEP_GRAPH_A = ("transformations", "groups", "instances", "connectors")

FIELDS_B = ("transformations", "interfaces", "fields")
GROUPS_B = ("transformations", "interfaces", "Router", "Union")
DATA_OBJECTS_B = ("transformations", "table", "flat_files")
OUTLINE_B = ("instances", "links")
PORTS_B = ("instances", "ports", "nested_ports")
PORT_CATALOG_B = (*FIELDS_B, *DATA_OBJECTS_B, "features")


def read_mappings_a(
    spark: SparkSession, data_dir: str, *parts: str, mentioning: str = ""
) -> DataFrame:
    """Read ``parts`` of dialect A mappings, optionally only from files containing any keyword in ``mentioning``."""
    return dialect_a.mappings(_files(spark, data_dir, "exports_a", mentioning), parts)


def read_mappings_b(
    spark: SparkSession, data_dir: str, *parts: str, mentioning: str = ""
) -> DataFrame:
    """Read ``parts`` of dialect B mappings, optionally only from files containing any keyword in ``mentioning``."""
    return dialect_b.mappings(_files(spark, data_dir, "exports_b", mentioning), parts)


def scan_a(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    """Read ``parts`` of dialect A mappings, plus a row per file with none, to determine which are current."""
    return dialect_a.scan(read_table(spark, data_dir, "exports_a"), parts)


def scan_b(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    """Read ``parts`` of dialect B mappings, plus a row per file with none, to determine which are current."""
    return dialect_b.scan(read_table(spark, data_dir, "exports_b"), parts)


def read_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the connections from all valid workflows."""
    return workflows.parse_connections(read_table(spark, data_dir, "workflow_exports"))


def read_delivered_files(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw dialect A, dialect B and workflow exports."""
    return [
        read_table(spark, data_dir, name)
        for name in ("exports_a", "exports_b", "workflow_exports")
    ]


def _files(
    spark: SparkSession, data_dir: str, table_name: str, words: str
) -> DataFrame:
    files = read_table(spark, data_dir, table_name)
    return documents.filter_by_keywords(files, *words.split()) if words else files
