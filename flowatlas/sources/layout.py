"""Declarative layouts that map XML elements and attributes to columns.

A layout is a dict from column names to field specs. It generates both the schema for Spark's XML
parser and the projection that renames the parsed values and drops wrapper elements. Every element
is declared as an array and every attribute as a string, so the schema does not depend on how often a
child occurs, and IDs such as ``01`` or ``T1`` are never inferred as numbers or timestamps.

Spark does not prune the schema of ``from_xml``, and skipping an element is several times cheaper
than converting it. :func:`prune` therefore reduces a layout to the parts that a job needs.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

ATTRIBUTE_PREFIX = "@"
# SQL identifier that projections use to reference the parsed root element.
ROOT = "root"


@dataclass(frozen=True)
class TextAttribute:
    """A string attribute of the current element, or of its first descendant at ``path``."""

    attribute: str
    path: str = ""


@dataclass(frozen=True)
class IntegerAttribute(TextAttribute):
    """An attribute cast to a 64-bit integer; null unless the entire value is a valid integer."""


@dataclass(frozen=True)
class ElementArray:
    """All elements at ``path`` as an array of structs in document order.

    The array is null only if ``optional`` is set and the first path segment is missing.
    """

    path: str
    layout: Layout
    optional: bool = False


@dataclass(frozen=True)
class ElementStruct(ElementArray):
    """The first element at ``path`` as a struct, or null if missing. An empty path selects the current element."""


@dataclass(frozen=True)
class TaggedElementArray:
    """A single array of differently named elements with the same schema, each tagged with its ``family``."""

    members: dict[str, ElementArray]


FieldSpec = TextAttribute | ElementArray | TaggedElementArray
Layout = dict[str, FieldSpec]


def get_part_names(layout: Layout) -> set[str]:
    """Return the names of all nested elements and families that can be passed to :func:`prune`."""
    names = set()
    for name, spec in layout.items():
        if not isinstance(spec, TextAttribute):
            names |= {name} | get_part_names(
                spec.members if isinstance(spec, TaggedElementArray) else spec.layout
            )
    return names


def prune(layout: Layout, parts: Collection[str]) -> Layout:
    """Prune a layout to its attributes and the nested elements named in ``parts``.

    A selected tagged array keeps all its families unless ``parts`` names a subset of them.
    """
    pruned: Layout = {}
    for name, spec in layout.items():
        if isinstance(spec, TextAttribute):
            pruned[name] = spec
        elif name in parts and isinstance(spec, TaggedElementArray):
            pruned[name] = TaggedElementArray(
                prune(spec.members, parts)
                or prune(spec.members, {*parts, *spec.members})
            )
        elif name in parts:
            pruned[name] = replace(spec, layout=prune(spec.layout, parts))
    return pruned


def build_xml_schema(layout: Layout) -> str:
    """Build the DDL type string that the XML parser needs for root elements with this layout."""

    def to_ddl(tree: dict | None) -> str:
        if tree is None:
            return "string"
        return f"array<struct<{', '.join(f'`{name}`: {to_ddl(child)}' for name, child in tree.items())}>>"

    return to_ddl(build_name_tree(layout))


def get_node_paths(layout: Layout, root: str) -> list[str]:
    """Return the path of every element and attribute that the layout reads, starting at ``root``."""

    def collect_paths(tree: dict | None, path: str) -> list[str]:
        return [
            path,
            *(
                node_path
                for name, child in (tree or {}).items()
                for node_path in collect_paths(child, f"{path}/{name}")
            ),
        ]

    return collect_paths(build_name_tree(layout), root)


def build_projection(layout: Layout, element: str = ROOT, depth: int = 0) -> list[str]:
    """Build the SQL select expressions that extract the layout's columns from the parsed ``element``."""
    return [
        f"{_field_value_sql(spec, element, depth)} AS `{name}`"
        for name, spec in layout.items()
    ]


def build_name_tree(layout: Layout) -> dict:
    """Build a tree of the XML names that the layout reads, with elements as dicts and attributes as None."""
    root: dict = {}

    def get_or_create_node(tree: dict, path: str) -> dict:
        for segment in filter(None, path.split("/")):
            tree = tree.setdefault(segment, {})
        return tree

    def add_fields(specs: Layout, tree: dict) -> None:
        for spec in specs.values():
            match spec:
                case TextAttribute(attribute, path):
                    get_or_create_node(tree, path)[ATTRIBUTE_PREFIX + attribute] = None
                case ElementArray(path, children):
                    add_fields(children, get_or_create_node(tree, path))
                case TaggedElementArray(members):
                    add_fields(members, tree)

    add_fields(layout, root)
    return root


def _field_value_sql(spec: FieldSpec, element: str, depth: int) -> str:
    match spec:
        case IntegerAttribute(attribute, path):
            text_sql = _field_value_sql(TextAttribute(attribute, path), element, depth)
            return rf"if({text_sql} RLIKE r'\A[-+]?\d++\z', try_cast({text_sql} AS bigint), NULL)"
        case TextAttribute(attribute, path):
            parent_sql = (
                f"get({_elements_at_path_sql(element, path)}, 0)" if path else element
            )
            return f"{parent_sql}.`{ATTRIBUTE_PREFIX}{attribute}`"
        case ElementStruct("", layout):
            return f"struct({', '.join(build_projection(layout, element, depth))})"
        case ElementStruct():
            return f"get({_struct_array_sql(spec, element, depth)}, 0)"
        case ElementArray():
            return _struct_array_sql(spec, element, depth)
        case TaggedElementArray(members):
            array_exprs = [
                _struct_array_sql(member, element, depth, f"'{name}' AS family")
                for name, member in members.items()
            ]
            return f"concat({', '.join(array_exprs)})"


def _struct_array_sql(
    spec: ElementArray, element: str, depth: int, *extra_fields: str
) -> str:
    lambda_var = f"e{depth}"
    fields_sql = ", ".join(
        [*extra_fields, *build_projection(spec.layout, lambda_var, depth + 1)]
    )
    array_sql = f"transform({_elements_at_path_sql(element, spec.path)}, {lambda_var} -> struct({fields_sql}))"
    return array_sql if spec.optional else f"coalesce({array_sql}, array())"


def _elements_at_path_sql(element: str, path: str) -> str:
    first, *rest = path.split("/")
    elements_sql = f"{element}.`{first}`"
    for segment in rest:
        elements_sql = f"flatten(array_compact({elements_sql}.`{segment}`))"
    return elements_sql
