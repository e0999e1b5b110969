"""Find XML elements by name at any depth, including inside mapplets, worklets and unknown wrapper elements."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from flowatlas.sources.portions import map_files, portions
from flowatlas.sources.strict_xml import walk_xml

_COLUMNS = """element_name owner_element owner_name object_name object_type from_field to_name to_type to_field
    connection_name connection_subtype""".split()

# Searchable elements and the attributes that populate the output columns, in order, starting at ``object_name``.
_ATTRIBUTES = {
    "TRANSFORMATION": ("NAME", "TYPE"),
    "INSTANCE": ("NAME", "TYPE"),
    "CONNECTOR": (
        "FROMINSTANCE",
        "FROMINSTANCETYPE",
        "FROMFIELD",
        "TOINSTANCE",
        "TOINSTANCETYPE",
        "TOFIELD",
    ),
    "SESSIONEXTENSION": ("SINSTANCENAME", "TYPE"),
    "AbstractTransformation": ("name", "type"),
    "Instance": ("name", "type"),
}
# Maps each owner (container) element to its name attribute.
_OWNER_NAME_ATTRIBUTES = {
    **dict.fromkeys(["MAPPING", "MAPPLET", "WORKFLOW", "WORKLET", "FOLDER"], "NAME"),
    **dict.fromkeys(["Mapping", "Mapplet"], "name"),
}


def find_elements(
    files_df: DataFrame, id_column: str, root: str, names: Collection[str]
) -> DataFrame:
    """Return one row per element matching ``names`` in each valid file, with its nearest enclosing owner.

    Session extensions use their first connection reference. Columns that do not apply to an element are null.
    """
    schema = ", ".join(["file_id bigint", *(f"{column} string" for column in _COLUMNS)])
    return map_files(
        files_df,
        [f"{id_column} AS file_id"],
        partial(_search_batches, root=root, names=names),
        schema,
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], root: str, names: Collection[str]
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        {"file_id": pa.int64(), **dict.fromkeys(_COLUMNS, pa.string())}
    )
    for batch in portions(batches):
        files = zip(*batch.to_pydict().values(), strict=True)
        element_arrays = [
            pa.array(_extract_elements(file_id, xml, root, names), row_type)
            for file_id, xml in files
        ]
        yield pa.RecordBatch.from_struct_array(pa.concat_arrays(element_arrays))


def _extract_elements(
    file_id: int, xml: str, root: str, names: Collection[str]
) -> list[dict]:
    rows, root_names, ancestors = [], [], []

    def on_start(name: str, attributes: dict[str, str]) -> None:
        if not ancestors:
            root_names.append(name)
        owner, parent = ancestors[-1] if ancestors else ({}, {})
        row = {}
        if name in names:
            values = zip(
                _COLUMNS[3:], map(attributes.get, _ATTRIBUTES[name]), strict=False
            )
            rows.append(
                row := dict(values, file_id=file_id, element_name=name, **owner)
            )
        elif name in _OWNER_NAME_ATTRIBUTES:
            owner = {
                "owner_element": name,
                "owner_name": attributes.get(_OWNER_NAME_ATTRIBUTES[name]),
            }
        elif (
            name == "CONNECTIONREFERENCE"
            and parent.get("element_name") == "SESSIONEXTENSION"
        ):
            parent.setdefault("connection_name", attributes.get("CONNECTIONNAME"))
            parent.setdefault("connection_subtype", attributes.get("CONNECTIONSUBTYPE"))
        ancestors.append((owner, row))

    return (
        rows if walk_xml(xml, on_start, ancestors.pop) and root_names == [root] else []
    )
