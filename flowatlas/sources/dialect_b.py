"""Parse dialect B exports: mappings whose instances, ports and fields reference each other by ID."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowatlas.functions.arrays import let
from flowatlas.functions.text import text_before
from flowatlas.nested import with_columns_once
from flowatlas.sources import documents
from flowatlas.sources.documents import DocumentKind
from flowatlas.sources.layout import (
    TaggedElementArray,
    IntegerAttribute,
    ElementArray,
    ElementStruct,
    TextAttribute,
    get_part_names,
    prune,
)

NAME = "B"

# Layouts mapping output column names to the export format's XML elements and attributes.
# The first dict gives each interface family's wrapper elements: (interface wrapper, field wrapper).
_INTERFACE_WRAPPERS = {
    "Aggregator": ("aggregatorInterface", "aggregatorFields"),
    "Expression": ("expressionInterface", "expressionFields"),
    "Filter": ("filterInterface", "filterFields"),
    "Java": ("javaInterfaces", "javaFields"),
    "Joiner": ("joinerInterfaces", "joinerFields"),
    "Lookup": ("lookupInterface", "lookupFields"),
    "Router": ("routerInterfaces", "routerFields"),
    "Sequence": ("sequenceGenInterfaces", "sequenceGenFields"),
    "Sorter": ("sorterDataInterface", "sorterFields"),
    "Sql": ("sqlInterfaces", "sqlFields"),
    "Union": ("unionInterfaces", "unionFields"),
    "UpdateStrategy": ("updateStrategyInterface", "updateStrategyFields"),
}
_FIELD = {
    "id": TextAttribute("id"),
    "name": TextAttribute("name"),
    "type": TextAttribute("type"),
    "precision": IntegerAttribute("precision"),
    "scale": IntegerAttribute("scale"),
    "input": TextAttribute("input"),
    "output": TextAttribute("output"),
    "expression": TextAttribute("expression"),
}
_INTERFACE = {
    "name": TextAttribute("name"),
    "input": TextAttribute("input"),
    "output": TextAttribute("output"),
    "condition": TextAttribute("dataCondition"),
}
_INTERFACES = TaggedElementArray(
    {
        family: ElementArray(
            f"{outer}/{family}DataInterface",
            {**_INTERFACE, "fields": ElementArray(f"{inner}/{family}Field", _FIELD)},
        )
        for family, (outer, inner) in _INTERFACE_WRAPPERS.items()
    }
)
_FEATURE_PATH = "ownedCapabilityTypes/ComplexType/features/StructuralFeature"
_FEATURE = {"id": TextAttribute("id"), "name": TextAttribute("name")}
_TABLE = {
    "name": TextAttribute("name"),
    "definition": TextAttribute("tableDefinition"),
    "definitions": TextAttribute("tableDefinitions"),
    "filter_condition": TextAttribute("filterCondition"),
    "sql_query": TextAttribute("sqlQuery"),
    "connection_info": TextAttribute("connectInfo", "defaultConfigs/DSORuntimeConfig"),
    "connection_name": TextAttribute(
        "connectionName", "defaultConfigs/DSORuntimeConfig"
    ),
    "features": ElementArray(_FEATURE_PATH, _FEATURE),
}
_FLAT_FILE = {
    "name": TextAttribute("name"),
    "id": TextAttribute("id", "defaultGenerator"),
    "source_file": TextAttribute("sourceFileName", "defaultReaderConfig"),
    "source_directory": TextAttribute("sourceFileDirectory.", "defaultReaderConfig"),
    "target_file": TextAttribute("targetFileName", "defaultWriterConfig"),
    "target_directory": TextAttribute("targetFileDirectory.", "defaultWriterConfig"),
    "features": ElementArray(f"defaultGenerator/{_FEATURE_PATH}", _FEATURE),
}
SETTINGS = {
    "active": TextAttribute("active"),
    "scope": TextAttribute("scope"),
    "filter_condition": TextAttribute("filterCondition"),
    "join_type": TextAttribute("joinType"),
    "join_condition": TextAttribute("joinCondition"),
    "case_sensitive": TextAttribute("caseSensitive"),
    "lookup_condition": TextAttribute("lookupCondition"),
    "multiple_matches": TextAttribute("multipleMatchHandling"),
    "return_port": TextAttribute("returnPort"),
    "dynamic_cache": TextAttribute("updateDynamicCacheCondition"),
    "sql_query": TextAttribute("sqlQuery"),
    "continue_on_error": TextAttribute("isContinueOnErrorSelected"),
    "max_output_rows": IntegerAttribute("maxOutRowCount"),
    "import_packages": TextAttribute("importPackagesSnippet"),
    "helper_code": TextAttribute("helperCodeSnippet"),
    "on_input_row": TextAttribute("onInputRowMethodSnippet"),
    "at_end_of_data": TextAttribute("onEndOfDataMethodSnippet"),
}
_FIELD_REFERENCE = {"field_id": TextAttribute("transformationField")}
_TRANSFORMATION = {
    "name": TextAttribute("name"),
    "type": TextAttribute("type"),
    "data_object_id": TextAttribute("dso"),
    "settings": ElementStruct("", SETTINGS),
    "interfaces": _INTERFACES,
    "sort_keys": ElementArray(
        "sortKeys/fieldRefs/SortKeyFieldRef/fieldRef", _FIELD_REFERENCE
    ),
    "group_by": ElementArray(
        "groupByFields/fields/TransformationFieldRef", _FIELD_REFERENCE
    ),
    "table": ElementStruct("anonymousDso", _TABLE),
}
_PORT_LINKS = {
    "id": TextAttribute("id"),
    "from_port": TextAttribute("fromPort"),
    "to_ports": TextAttribute("toPorts"),
}
_PORT = {
    **_PORT_LINKS,
    **_FIELD_REFERENCE,
    "nested_ports": ElementArray(
        "children/NestedPort",
        {**_PORT_LINKS, "field_id": TextAttribute("structuralFeature")},
    ),
}
_INSTANCE = {
    "id": TextAttribute("id"),
    "name": TextAttribute("name"),
    "links": ElementArray(
        "fromOutlineLinks/OutlineLink", {"to_instance_id": TextAttribute("toInstance")}
    ),
    "ports": ElementArray("ports/TransformationFieldPort", _PORT),
}
_MAPPING = {
    "name": TextAttribute("name"),
    "transformations": ElementArray(
        "transformations/AbstractTransformation", _TRANSFORMATION, optional=True
    ),
    "instances": ElementArray("instances/Instance", _INSTANCE),
}
_ROOT = {
    "mappings": ElementArray("Mapping", _MAPPING),
    "transformations": ElementArray(
        "transformations/AbstractTransformation", _TRANSFORMATION
    ),
    "flat_files": ElementArray("FlatByteDataSource", _FLAT_FILE),
}

EXPORT = DocumentKind("IMX", _ROOT)

_COLUMN = {
    "name": TextAttribute("name"),
    "precision": IntegerAttribute("precision"),
    "scale": IntegerAttribute("scale"),
}
_DEFINITION_PATHS = {
    "in_mapping": (
        "Mapping/transformations/AbstractTransformation/anonymousDso",
        _FEATURE_PATH,
    ),
    "in_root": ("transformations/AbstractTransformation/anonymousDso", _FEATURE_PATH),
    "flat_file": ("FlatByteDataSource", f"defaultGenerator/{_FEATURE_PATH}"),
}
_ALL_DEFINITIONS = TaggedElementArray(
    {
        family: ElementArray(
            path,
            {
                "name": TextAttribute("name"),
                "columns": ElementArray(columns_path, _COLUMN),
            },
        )
        for family, (path, columns_path) in _DEFINITION_PATHS.items()
    }
)
DEFINITIONS = DocumentKind(EXPORT.root, {"definitions": _ALL_DEFINITIONS})

# SQL that filters a mapping's transformations to those referenced by an instance. Lineage only needs these.
PLACED_TRANSFORMATIONS = let(
    "placed",
    "instances.name",
    "filter(transformations, t -> array_contains(placed, t.name))",
)


def parse(exports: DataFrame, parts: Collection[str] | None = None) -> DataFrame:
    """Parse each export, adding ``dialect``, ``status``, ``mapping_count`` and the root-level arrays.

    ``parts`` selects the nested elements to parse, such as ``transformations`` and their ``interfaces``,
    optionally restricted to a family such as ``Router``. By default, all are parsed.
    """
    parsed_df = documents.parse(exports, EXPORT.only(_resolve_required_parts(parts)))
    return parsed_df.selectExpr(
        f"'{NAME}' AS dialect", "*", "size(mappings) AS mapping_count"
    )


def scan(exports: DataFrame, parts: Collection[str] | None = None) -> DataFrame:
    """Return the rows of :func:`mappings` with ``status``, plus one row for each file without mappings."""
    return _parse_and_explode(exports, _resolve_required_parts(parts)).drop(
        "shares", "sharers"
    )


def compact_scan(exports: DataFrame) -> DataFrame:
    """Return the rows of :func:`scan` with root-level transformations deduplicated for storage.

    The first mapping that shares them stores the full list; the others store only those their instances reference.
    This is sufficient for lineage and the Main report. Otherwise, use :func:`with_all_transformations` to restore them.
    """
    is_first = "mapping_no = get(sharers, 0).mapping_no"
    return with_columns_once(
        _parse_and_explode(exports, _resolve_required_parts(None)),
        transformations=f"if(shares AND NOT {is_first}, {PLACED_TRANSFORMATIONS}, transformations)",
        users=f"CASE WHEN NOT shares THEN array(struct(mapping_no, mapping_name)) WHEN {is_first} THEN sharers END",
    ).drop("shares", "sharers")


def with_all_transformations(compact_df: DataFrame) -> DataFrame:
    """Return each mapping's key and full ``transformations`` list from the output of :func:`compact_scan`."""
    # Codegen would buffer all copies of a list at once. A generator with a lambda yields them one at a time.
    return compact_df.selectExpr(
        "export_id", "inline(transform(users, one -> one))", "transformations"
    )


def mappings(exports: DataFrame, parts: Collection[str] | None = None) -> DataFrame:
    """Return one row per mapping in each valid export, with its ``transformations`` and ``instances``.

    A mapping without a transformation list falls back to the root-level list. Each transformation includes
    its ``kind`` (the part of its type before the colon) and the ``flat_files`` it references.
    """
    return documents.filter_mapping_rows(scan(exports, parts))


def definitions(exports: DataFrame) -> DataFrame:
    """Add ``dialect``, ``status`` and the ``definitions`` of all tables and flat files, with their ``columns``."""
    return documents.parse(exports, DEFINITIONS).selectExpr(f"'{NAME}' AS dialect", "*")


def _parse_and_explode(exports: DataFrame, parts: Collection[str]) -> DataFrame:
    """Return the rows of :func:`scan` with the helper columns ``shares`` and ``sharers``.

    ``shares`` flags a mapping that uses the root-level transformations; ``sharers`` lists all such mappings in its file.
    The shared list is attached after the explode, as copying it per mapping within one file row could exhaust the heap.
    """
    parsed_df = parse(exports, parts)
    fields = [
        "m.name AS mapping_name",
        *["m.instances AS instances"] * ("instances" in parts),
    ]
    if "transformations" in parts:
        fields += [
            f"{_enrich_transformations_sql('m.transformations', parts)} AS own",
            "m.transformations IS NULL AS shares",
        ]
        sharing_mapping_sql = "if(m.transformations IS NULL, struct(place + 1 AS mapping_no, m.name AS mapping_name), NULL)"
        sharing_array_sql = (
            f"array_compact(transform(mappings, (m, place) -> {sharing_mapping_sql}))"
        )
        parsed_df = with_columns_once(
            parsed_df,
            transformations=_enrich_transformations_sql("transformations", parts),
            sharers=sharing_array_sql,
        )
    drop_columns = [name for name in ("mappings", "flat_files") if name in parts]
    exploded_df = documents.explode_mappings(
        parsed_df,
        f"transform(mappings, m -> struct({', '.join(fields)}))",
        *drop_columns,
    )
    if "transformations" not in parts:
        return exploded_df
    return exploded_df.withColumn(
        "transformations", expr("if(shares, transformations, own)")
    ).drop("own")


def _enrich_transformations_sql(transformations: str, parts: Collection[str]) -> str:
    """Build SQL that adds ``kind`` and, if requested, ``flat_files`` to each struct in ``transformations``."""
    fields = [f"t.`{name}` AS `{name}`" for name in prune(_TRANSFORMATION, parts)]
    fields.append(f"{text_before('t.type', ':')} AS kind")
    if "flat_files" in parts:
        fields.append("filter(flat_files, f -> f.id = t.data_object_id) AS flat_files")
    return f"transform({transformations}, t -> struct({', '.join(fields)}))"


def _resolve_required_parts(parts: Collection[str] | None) -> set[str]:
    return get_part_names(EXPORT.layout) if parts is None else {"mappings", *parts}
