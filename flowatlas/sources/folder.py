"""Read XML files from folders as an alternative to the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowatlas.functions.text import literal
from flowatlas.nested import with_columns_once
from flowatlas.session import set_default_conf
from flowatlas.sources import dialect_a, dialect_b
from flowatlas.sources.documents import root_name_sql

_FILE_NAME = "substring_index(file_path, '/', -1)"

# Windows-1252 is Latin-1 with printable characters in place of these control codes.
_CONTROL_CODES = bytes(range(0x80, 0xA0))
_LATIN1_TO_CP1252_ARGS = ", ".join(
    literal(_CONTROL_CODES.decode(codec, "replace")) for codec in ("latin-1", "cp1252")
)
_WESTERN_ENCODING_PATTERN = (
    r"(?i)\A<\?xml[^>]*encoding\s*=\s*.(?:ISO-8859-1|windows-1252)\b"
)

# SQL that decodes file content. If it is neither valid UTF-8 nor declared as ISO-8859-1 or Windows-1252,
# an illegal XML character is appended so the file is quarantined as malformed along with its decodable text.
_DECODE_CONTENT_SQL = f"""
    CASE WHEN is_valid_utf8(string(content)) THEN string(content)
         WHEN decode(content, 'ISO-8859-1') RLIKE {literal(_WESTERN_ENCODING_PATTERN)}
             THEN translate(decode(content, 'ISO-8859-1'), {_LATIN1_TO_CP1252_ARGS})
         ELSE concat(make_valid_utf8(string(content)), chr(26)) END"""


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one file, or all ``.xml`` files in a folder recursively, in the format of the export tables.

    ``export_id`` is a hash of the path and modification time, so a modified file counts as a new delivery.

    Lowers the session's ``spark.sql.files.openCostInBytes`` unless it is already set. The default of 4 MB
    per file packs so few files into each partition that task startup costs more than parsing.
    """
    set_default_conf(spark, "spark.sql.files.openCostInBytes")
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.[xX][mM][lL]"
    )
    return files_df.selectExpr(
        "xxhash64(path, modificationTime) AS export_id",
        "string(NULL) AS repository",
        "path AS file_path",
        "modificationTime AS exported_at",
        "modificationTime AS received_at",
        f"{_DECODE_CONTENT_SQL} AS xml",
    )


def read_with_workflows(
    spark: SparkSession, exports_path: str, workflows_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read dialect A exports and their workflows, with ``workflow_id`` as the join key.

    A single workflow file applies to all exports. If ``workflows_path`` is a folder, workflows are
    matched to exports by file name.
    """
    join_key_sql = "''" if workflows_path.lower().endswith(".xml") else _FILE_NAME
    exports_df, workflows_df = (
        read_files(spark, path).selectExpr(
            "*", f"xxhash64({join_key_sql}) AS workflow_id"
        )
        for path in (exports_path, workflows_path)
    )
    return exports_df, workflows_df.drop("export_id")


def list_mappings(files_df: DataFrame) -> DataFrame:
    """Return one row per mapping, detecting each file's dialect from its root element rather than its file name.

    Each file is read and parsed once: rows pass through both dialect parsers, but each parser only
    receives the XML routed to it. Empty, malformed and unrecognized files produce no rows.
    """
    parts = ["transformations", "instances"]
    summary_sql = """if(mapping_no IS NULL, NULL, struct(
        dialect, mapping_no, mapping_name,
        bigint(size(transformations)) AS transformations, bigint(size(instances)) AS instances))"""
    classified_df = with_columns_once(
        with_columns_once(files_df, text="xml"),
        is_b=f"{root_name_sql('text')} = '{dialect_b.EXPORT.root}'",
    )
    routed_df = classified_df.selectExpr(
        f"{_FILE_NAME} AS file_name",
        "if(is_b, NULL, text) AS xml",
        "if(is_b, text, NULL) AS xml_b",
    )
    parsed_a_df = dialect_a.scan(routed_df, parts).selectExpr(
        "file_name", f"{summary_sql} AS found_a", "xml_b AS xml"
    )
    summaries_df = dialect_b.scan(parsed_a_df, parts).selectExpr(
        "file_name", f"coalesce(found_a, {summary_sql}) AS found"
    )
    return summaries_df.filter("found IS NOT NULL").select("file_name", "found.*")
