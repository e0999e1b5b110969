"""Write and read CSV reports, preserving text exactly on a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowatlas.storage import create_empty_df, escape_glob

# Headers that report consumers expect after export_id, mapping_no and Mapping Reference.
_STEP_LINK_HEADERS = (
    "From Transformation, From Type, From Group, To Transformation, To Type, To Group"
)
_HEADERS_A = {
    "Main": "GroupKey, Step Name, Object Name, Object Type, Object Description, Step For, GroupNames",
    "Source": "Source Name, Connection Name, Source Type, Source Object, SQL Query, Query Filter",
    "Target": "Target Name, Connection Name, Source Type, Target Object, CreateAtRuntime",
    "Expression": "Expression Name, Field Type, Field Name, Type, Precision, Scale, Expression Text",
    "Incoming Fields": "Transformation Name, File Rules - Operator, Field Selection Criteria, Detail_Output",
    "Filter": "Filter Name, Filter Type, Advanced Filter Condition",
    "Router": "Router Name, Group Name, Group Condition",
    "Aggregator": "Aggregator Name, Port_Name, Precision, Is_Aggregate_Column",
    "Sorter": "Sorter Name, Sort Field, Order",
    "Joiner": "Joiner Name, Join Type, Join Condition_Master, Join Condition_Detail",
    "Transformation Lineage": _STEP_LINK_HEADERS,
    "Target Field Mapping": "Target Name, Field Map Option, Field_Map",
    "Ports Rename Details": f"{_STEP_LINK_HEADERS}, Field_Map",
}
_HEADERS_B = {
    **_HEADERS_A,
    "Source": "Source Name, Connection Name, Source Type, Source Object",
    "Target": "Source Name, Connection Name, Source Type, Source Object, Directory",
    "Joiner": "Joiner Name, Join Type, Join Condition_Master, Join Condition_Details",
    "Ports Rename Details": f"{_STEP_LINK_HEADERS}, Port_trans",
    "SQL": (
        "Transformation Name, Connection Name, SQL Type, Field Mapping, Is Active, Auto Commit, "
        "Is Continue on Error, Max Output Row Count, Transformation Scope, Add NumRowsAffected Port"
    ),
    "Java": (
        "Transformation Name, Is Active, Transformation Scope, Enable High Precision, ClassPath, "
        "Import Packages, Helper Code, On Input Row, At the End of Data, On Receiving Transaction"
    ),
    "Lookup": (
        "Lookup Name, Is Unconnected Lookup, Connection Name, Lookup Object, Multiple Matches, SQL Override, "
        "Source Filter, Caching Enabled, Is Lookup Static, Is Dynamic Lookup, Return Fields"
    ),
    "New Fields": "Transformation Name, Field Name, Field Type, Type, Precision, Scale",
}
HEADERS = {
    dialect: {
        name: f"export_id, mapping_no, Mapping Reference, {text}".split(", ")
        for name, text in reports.items()
    }
    for dialect, reports in {"A": _HEADERS_A, "B": _HEADERS_B}.items()
}

# Use RFC 4180 quoting. Spark's defaults would trim values and treat backslashes as escapes, and line separator
# auto-detection would convert carriage returns inside an expression to line feeds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_headers(dialect: str, number_steps: bool = False) -> dict[str, list[str]]:
    """Return a dialect's :data:`HEADERS`. ``number_steps`` adds ``step_no`` to Main after the mapping columns."""
    main_headers = HEADERS[dialect]["Main"]
    return HEADERS[dialect] | {
        "Main": [*main_headers[:3], *["step_no"] * number_steps, *main_headers[3:]]
    }


def apply_csv_headers(report: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Rename report columns to their CSV headers, dropping ``step_no`` unless it is in ``headers``."""
    return (report if "step_no" in headers else report.drop("step_no")).toDF(*headers)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one CSV file with a header per partition to a new directory, preserving row order within each."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read the CSV directories in ``paths`` with all ``columns`` as strings. Empty values are read as null."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.options(**_CSV_OPTIONS)
        .schema(schema)
        .csv([escape_glob(path) for path in paths])
    )
