"""Validate every input file before conversion, and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowatlas.sinks.batches import BatchFolder
from flowatlas.sources import dialect_a, dialect_b, workflows
from flowatlas.sources.documents import IS_VALID
from flowatlas.storage import staged

_RESULTS_SCHEMA = (
    "table_name string, file_id bigint, file_path string, status string, detail string"
)
QUARANTINE_SCHEMA = f"{_RESULTS_SCHEMA}, xml string"

# SQL expression for the most likely cause of an invalid file's ``status``.
_ERROR_DETAIL = r"""
    CASE WHEN status = 'empty' THEN 'the file holds no text'
         WHEN status = 'wrong_root' THEN concat('the root element is ', root_name)
         WHEN status != 'malformed' THEN NULL
         WHEN xml NOT RLIKE r'\A\x{FEFF}?\s*+<' THEN 'the text is not XML'
         WHEN xml RLIKE r'&(?!#?\w++;)' THEN 'the XML holds an unescaped ampersand'
         ELSE 'the XML is cut off, wrongly nested or otherwise damaged' END"""

_VALIDATION_RESULT = f"""
    CASE WHEN NOT {IS_VALID} THEN array(status, detail)
         WHEN NOT has_content THEN array('no_content', 'the file holds nothing to convert')
         WHEN table_name = 'exports_a' AND has_workflow IS NULL
             THEN array('no_workflow', 'without a sound workflow, connections stay unknown')
         ELSE array('ok', '') END"""


class Validation:
    """Validates input files and exposes the latest results and quarantine table in ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = BatchFolder(spark, output_dir)

    def run(
        self, exports_a: DataFrame, exports_b: DataFrame, workflow_exports: DataFrame
    ) -> None:
        """Assign each file the first ``status`` that applies.

        ``empty``, ``malformed`` and ``wrong_root`` files are quarantined with their raw text. Valid files
        may be flagged as ``no_content`` or, in dialect A, ``no_workflow``; otherwise they are ``ok``.
        """

        def select_validation_columns(
            parsed: DataFrame,
            table_name: str,
            content_count_sql: str,
            workflow_id_sql: str = "NULL",
        ) -> DataFrame:
            return _select_file_status(
                parsed,
                table_name,
                f"{content_count_sql} > 0 AS has_content",
                f"{workflow_id_sql} AS workflow_id",
            )

        all_files = (
            select_validation_columns(
                dialect_a.parse(exports_a, ()),
                "exports_a",
                "mapping_count",
                "workflow_id",
            )
            .union(
                select_validation_columns(
                    dialect_b.parse(exports_b, ()), "exports_b", "mapping_count"
                )
            )
            .union(
                select_validation_columns(
                    workflows.scan(workflow_exports),
                    "workflow_exports",
                    "size(extensions)",
                )
            )
        )
        with staged(all_files) as files, self._folder.commit("check") as batch_dir:
            files.filter(f"NOT {IS_VALID}").drop(
                "has_content", "workflow_id"
            ).write.parquet(f"{batch_dir}/quarantine")
            _build_validation_results(files).write.parquet(f"{batch_dir}/verdicts")

    def verdicts(self) -> DataFrame:
        """Return one row per file, with its ``status`` and a ``detail`` that explains it."""
        return self._folder.read_latest("verdicts", _RESULTS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the validation results and raw text of the invalid files."""
        return self._folder.read_latest("quarantine", QUARANTINE_SCHEMA)


def get_quarantine_rows(parsed: DataFrame, table_name: str) -> DataFrame:
    """Return the invalid files in one parsed table, with the columns of :data:`QUARANTINE_SCHEMA`."""
    return _select_file_status(parsed.filter(f"NOT {IS_VALID}"), table_name)


def _select_file_status(
    parsed: DataFrame, table_name: str, *extra_exprs: str
) -> DataFrame:
    id_column = "workflow_id" if table_name == "workflow_exports" else "export_id"
    return parsed.selectExpr(
        f"'{table_name}' AS table_name",
        f"{id_column} AS file_id",
        "file_path",
        "status",
        f"{_ERROR_DETAIL} AS detail",
        f"if({IS_VALID}, NULL, xml) AS xml",
        *extra_exprs,
    )


def _build_validation_results(files: DataFrame) -> DataFrame:
    valid_workflows = files.filter(
        f"table_name = 'workflow_exports' AND {IS_VALID}"
    ).selectExpr("file_id AS workflow_id", "true AS has_workflow")
    # Exclude null join keys to avoid skew: they would all be shuffled to the same partition.
    joined = files.filter("workflow_id IS NOT NULL").join(
        valid_workflows, "workflow_id", "left"
    )
    return joined.unionByName(
        files.filter("workflow_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "table_name",
        "file_id",
        "file_path",
        f"({_VALIDATION_RESULT})[0] AS status",
        f"({_VALIDATION_RESULT})[1] AS detail",
    )
