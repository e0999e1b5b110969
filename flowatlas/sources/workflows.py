"""Parse workflow files, whose sessions assign database connections to dialect A instances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowatlas.sources import documents
from flowatlas.sources.documents import IS_VALID, DocumentKind
from flowatlas.sources.layout import TaggedElementArray, ElementArray, TextAttribute

# Layouts mapping output column names to the workflow format's XML elements and attributes.
_EXTENSION = {
    "object_name": TextAttribute("SINSTANCENAME"),
    "object_type": TextAttribute("TYPE"),
    "connection_name": TextAttribute("CONNECTIONNAME", "CONNECTIONREFERENCE"),
    "connection_subtype": TextAttribute("CONNECTIONSUBTYPE", "CONNECTIONREFERENCE"),
}
_EXTENSIONS = TaggedElementArray(
    {
        "in_folder": ElementArray(
            "REPOSITORY/FOLDER/SESSION/SESSIONEXTENSION", _EXTENSION
        ),
        "in_workflow": ElementArray(
            "REPOSITORY/FOLDER/WORKFLOW/SESSION/SESSIONEXTENSION", _EXTENSION
        ),
    }
)

WORKFLOW = DocumentKind("POWERMART", {"extensions": _EXTENSIONS})

_SESSION = {
    "mapping_name": TextAttribute("MAPPINGNAME"),
    "extensions": ElementArray("SESSIONEXTENSION", _EXTENSION),
}
_SESSIONS = TaggedElementArray(
    {
        "in_folder": ElementArray("REPOSITORY/FOLDER/SESSION", _SESSION),
        "in_workflow": ElementArray("REPOSITORY/FOLDER/WORKFLOW/SESSION", _SESSION),
    }
)
SESSIONS = DocumentKind(WORKFLOW.root, {"sessions": _SESSIONS})


def scan(workflow_exports: DataFrame) -> DataFrame:
    """Parse each file, adding ``status`` and all session ``extensions``. Only invalid files keep their ``xml``."""
    return documents.parse(workflow_exports, WORKFLOW)


def extract_connections(scanned_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`scan` into one row per session extension with a non-null ``connection_subtype``."""
    extensions_df = scanned_df.selectExpr("workflow_id", "inline_outer(extensions)")
    return extensions_df.filter("connection_subtype IS NOT NULL").drop("family")


def parse_connections(workflow_exports: DataFrame) -> DataFrame:
    """Return the connection of each source and target instance, by ``workflow_id`` and ``object_name``."""
    return extract_connections(scan(workflow_exports))


def parse_sessions(workflow_exports: DataFrame) -> DataFrame:
    """Return the ``sessions`` of each valid workflow, including their ``mapping_name`` and ``extensions``."""
    return (
        documents.parse(workflow_exports, SESSIONS)
        .filter(IS_VALID)
        .select("workflow_id", "sessions")
    )
