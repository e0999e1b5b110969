"""Builders for the XML documents and input tables used in tests. All data is synthetic."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import pairwise
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_DELIVERY_FIELDS = {
    "repository": pa.string(),
    "file_path": pa.string(),
    "exported_at": _TIMESTAMP_TYPE,
    "received_at": _TIMESTAMP_TYPE,
}
_SCHEMAS = {
    "exports_a": {
        "export_id": pa.int64(),
        **_DELIVERY_FIELDS,
        "workflow_id": pa.int64(),
        "xml": pa.string(),
    },
    "exports_b": {"export_id": pa.int64(), **_DELIVERY_FIELDS, "xml": pa.string()},
    "workflow_exports": {
        "workflow_id": pa.int64(),
        **_DELIVERY_FIELDS,
        "xml": pa.string(),
    },
    "run_requests": {
        "request_id": pa.int64(),
        "dialect": pa.string(),
        "export_id": pa.int64(),
        "bundle_name": pa.string(),
        "requested_at": _TIMESTAMP_TYPE,
    },
}


def element(path, *children, **attributes):
    """Build nested XML elements along ``path``, adding the children and non-None attributes to the innermost element."""
    outer, _, inner = path.partition("/")
    if inner:
        return f"<{outer}>{element(inner, *children, **attributes)}</{outer}>"
    attributes_xml = "".join(
        f" {name}={quoteattr(value)}"
        for name, value in attributes.items()
        if value is not None
    )
    return (
        f"<{outer}{attributes_xml}>{''.join(children)}</{outer}>"
        if children
        else f"<{outer}{attributes_xml}/>"
    )


def make_arrow_table(name, rows):
    """Build an Arrow input table. Each row is a dict of column overrides or an XML string; default IDs start at 1."""
    schema = pa.schema(_SCHEMAS[name])
    records = [
        {
            schema.names[0]: row_id,
            "file_path": f"{row_id}.xml",
            "received_at": BASE_TIMESTAMP,
            "requested_at": BASE_TIMESTAMP,
        }
        | (row if isinstance(row, dict) else {"xml": row})
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(output_dir, **tables):
    """Write all four input tables as Parquet and return the output directory. Omitted tables are written empty."""
    for name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def make_input_df(spark, name, *rows):
    """Build an input DataFrame from rows in the format accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def export_a(*folder_children):
    return element("POWERMART/REPOSITORY/FOLDER", *folder_children, NAME="folder")


def mapping_a(*chains, name="m"):
    """Build mapping XML from step chains such as ``"sq exp tgt"``, inferring each step's type from its name prefix."""

    def infer_step_type(step):
        types_by_prefix = {
            "sq": "Source Qualifier",
            "seq": "Sequence",
            "tgt": "Target Definition",
        }
        return next(
            (
                step_type
                for prefix, step_type in types_by_prefix.items()
                if step.startswith(prefix)
            ),
            "Expression",
        )

    steps = dict.fromkeys(step for chain in chains for step in chain.split())
    step_elements = [
        (
            element(
                "INSTANCE", NAME=step, TYPE="TARGET", TRANSFORMATION_NAME=step.upper()
            )
            if step.startswith("tgt")
            else element("TRANSFORMATION", NAME=step, TYPE=infer_step_type(step))
        )
        for step in steps
    ]
    connectors = [
        element(
            "CONNECTOR",
            FROMINSTANCE=src,
            FROMINSTANCETYPE=infer_step_type(src),
            TOINSTANCE=dst,
            TOINSTANCETYPE=infer_step_type(dst),
        )
        for chain in chains
        for src, dst in pairwise(chain.split())
    ]
    return element("MAPPING", *step_elements, *connectors, NAME=name)


def workflow(**connections):
    """Build workflow XML that assigns one connection to each named instance."""
    extensions = [
        element(
            "SESSIONEXTENSION",
            element(
                "CONNECTIONREFERENCE", CONNECTIONNAME=connection, CONNECTIONSUBTYPE="DB"
            ),
            SINSTANCENAME=instance,
        )
        for instance, connection in connections.items()
    ]
    return element("POWERMART/REPOSITORY/FOLDER/SESSION", *extensions)
