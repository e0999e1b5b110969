"""Parse dialect A exports: folders of definitions and mappings whose ports are linked by connectors."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowatlas.functions.arrays import let
from flowatlas.nested import with_columns_once
from flowatlas.sources import documents
from flowatlas.sources.documents import IS_VALID, DocumentKind
from flowatlas.sources.layout import (
    TaggedElementArray,
    IntegerAttribute,
    ElementArray,
    TextAttribute,
    get_part_names,
    prune,
)

NAME = "A"

# Layouts mapping output column names to the export format's XML elements and attributes.
_PORT = {
    "name": TextAttribute("NAME"),
    "data_type": TextAttribute("DATATYPE"),
    "precision": IntegerAttribute("PRECISION"),
    "scale": IntegerAttribute("SCALE"),
    "port_type": TextAttribute("PORTTYPE"),
    "expression": TextAttribute("EXPRESSION"),
    "expression_type": TextAttribute("EXPRESSIONTYPE"),
    "is_sort_key": TextAttribute("ISSORTKEY"),
    "sort_direction": TextAttribute("SORTDIRECTION"),
    "group_name": TextAttribute("GROUP"),
    "ref_field": TextAttribute("REF_FIELD"),
}
_TRANSFORMATION = {
    "name": TextAttribute("NAME"),
    "type": TextAttribute("TYPE"),
    "groups": ElementArray(
        "GROUP",
        {
            "name": TextAttribute("NAME"),
            "type": TextAttribute("TYPE"),
            "condition": TextAttribute("EXPRESSION"),
        },
    ),
    "settings": ElementArray(
        "TABLEATTRIBUTE",
        {"name": TextAttribute("NAME"), "value": TextAttribute("VALUE")},
    ),
    "ports": ElementArray("TRANSFORMFIELD", _PORT),
}
_INSTANCE = {
    "name": TextAttribute("NAME"),
    "type": TextAttribute("TYPE"),
    "transformation_name": TextAttribute("TRANSFORMATION_NAME"),
    "transformation_type": TextAttribute("TRANSFORMATION_TYPE"),
    "reusable": TextAttribute("REUSABLE"),
    "dbd_name": TextAttribute("DBDNAME"),
    "description": TextAttribute("DESCRIPTION"),
    "associated_source": TextAttribute("NAME", "ASSOCIATED_SOURCE_INSTANCE"),
}
_CONNECTOR = {
    "from_transformation": TextAttribute("FROMINSTANCE"),
    "from_type": TextAttribute("FROMINSTANCETYPE"),
    "from_field": TextAttribute("FROMFIELD"),
    "to_transformation": TextAttribute("TOINSTANCE"),
    "to_type": TextAttribute("TOINSTANCETYPE"),
    "to_field": TextAttribute("TOFIELD"),
}
_MAPPING = {
    "name": TextAttribute("NAME"),
    "transformations": ElementArray("TRANSFORMATION", _TRANSFORMATION),
    "instances": ElementArray("INSTANCE", _INSTANCE),
    "connectors": ElementArray("CONNECTOR", _CONNECTOR),
}
_DEFINITION = {
    "name": TextAttribute("NAME"),
    "business_name": TextAttribute("BUSINESSNAME"),
    "database_type": TextAttribute("DATABASETYPE"),
}
_FOLDER = {
    "name": TextAttribute("NAME"),
    "source_definitions": ElementArray("SOURCE", _DEFINITION),
    "target_definitions": ElementArray(
        "TARGET",
        {
            **_DEFINITION,
            "columns": ElementArray("TARGETFIELD", {"name": TextAttribute("NAME")}),
        },
    ),
    "transformations": ElementArray("TRANSFORMATION", _TRANSFORMATION),
    "mappings": ElementArray("MAPPING", _MAPPING),
}

EXPORT = DocumentKind(
    "POWERMART", {"folders": ElementArray("REPOSITORY/FOLDER", _FOLDER)}
)

_COLUMN = {name: _PORT[name] for name in ("name", "data_type", "precision", "scale")}
_DEFINITIONS_BY_ROLE = TaggedElementArray(
    {
        role: ElementArray(
            f"REPOSITORY/FOLDER/{role}",
            {
                "name": TextAttribute("NAME"),
                "columns": ElementArray(f"{role}FIELD", _COLUMN),
            },
        )
        for role in ("SOURCE", "TARGET")
    }
)
DEFINITIONS = DocumentKind(EXPORT.root, {"definitions": _DEFINITIONS_BY_ROLE})

# SQL for the mapping arrays that depend on the folder's ``shared`` definitions. A reusable transformation takes
# the name of the instance that references it.
_WITH_SHARED_COLUMNS = {
    "transformations": """
        concat(transformations, flatten(transform(
            filter(instances, i -> i.reusable = 'YES'),
            i -> transform(filter(shared.transformations, t -> t.name = i.transformation_name),
                           t -> struct(i.name AS name, {definition})))))""",
    "target_definitions": let(
        "used",
        "instances.transformation_name",
        "filter(shared.target_definitions, d -> array_contains(used, d.name))",
    ),
}


def parse(exports: DataFrame, parts: Collection[str] | None = None) -> DataFrame:
    """Parse each export, adding ``dialect``, ``status``, ``mapping_count`` and the nested ``folders``.

    ``parts`` selects the nested elements to parse, such as ``transformations`` and their ``ports``.
    By default, all are parsed.
    """
    parsed_df = documents.parse(exports, EXPORT.only(_resolve_required_parts(parts)))
    return parsed_df.selectExpr(
        f"'{NAME}' AS dialect", "*", "size(flatten(folders.mappings)) AS mapping_count"
    )


def folders(exports: DataFrame, parts: Collection[str] | None = None) -> DataFrame:
    """Explode valid exports into one row per ``folder`` struct, which is null for an export without folders."""
    return (
        parse(exports, parts)
        .filter(IS_VALID)
        .selectExpr("* EXCEPT (xml, folders)", "explode_outer(folders) AS folder")
    )


def scan(exports: DataFrame, parts: Collection[str] | None = None) -> DataFrame:
    """Return the rows of :func:`mappings` with ``status``, plus one row for each file without mappings."""
    parts = _resolve_required_parts(parts)
    shared_columns = [name for name in _WITH_SHARED_COLUMNS if name in parts]
    local_fields = [
        f"m.{name} AS {name}" for name in prune(_MAPPING, parts) if name != "name"
    ]
    mapping_fields_sql = ", ".join(
        [
            "m.name AS mapping_name",
            "f.name AS folder_name",
            "folder_no AS folder_no",
            *local_fields,
        ]
    )
    folder_fields_sql = ", ".join(
        ["f.name AS name", *(f"f.{name} AS {name}" for name in shared_columns)]
    )
    # Attach shared definitions after the explode. Copying them per mapping within one file row could exhaust the heap.
    exploded_df = documents.explode_mappings(
        parse(exports, parts).selectExpr(
            "*", f"transform(folders, f -> struct({folder_fields_sql})) AS definitions"
        ),
        f"flatten(transform(folders, (f, folder_no) -> transform(f.mappings, m -> struct({mapping_fields_sql}))))",
        "folders",
    ).withColumn("shared", expr("get(definitions, folder_no)"))
    definition_fields_sql = ", ".join(
        f"t.{name} AS {name}"
        for name in prune(_TRANSFORMATION, parts)
        if name != "name"
    )
    array_exprs = {
        name: _WITH_SHARED_COLUMNS[name].format(definition=definition_fields_sql)
        for name in shared_columns
    }
    return (
        with_columns_once(exploded_df, **array_exprs) if array_exprs else exploded_df
    ).drop("definitions", "folder_no", "shared")


def mappings(exports: DataFrame, parts: Collection[str] | None = None) -> DataFrame:
    """Return one row per mapping in each valid export, with its elements as arrays of structs.

    ``mapping_no`` is sequential across all folders in a file. ``transformations`` holds the mapping's local
    and referenced reusable transformations; ``target_definitions`` holds the folder targets it references.
    """
    return documents.filter_mapping_rows(scan(exports, parts))


def definitions(exports: DataFrame) -> DataFrame:
    """Add ``dialect``, ``status`` and the ``definitions`` of all sources and targets, with their ``columns``."""
    return documents.parse(exports, DEFINITIONS).selectExpr(f"'{NAME}' AS dialect", "*")


def _resolve_required_parts(parts: Collection[str] | None) -> set[str]:
    if parts is None:
        return get_part_names(EXPORT.layout)
    # Instances are needed to resolve which of the folder's reusable transformations a mapping uses.
    return {
        "folders",
        "mappings",
        *parts,
        *(["instances"] if "transformations" in parts else []),
    }
