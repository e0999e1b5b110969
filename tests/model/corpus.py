"""In-memory representation of the input tables, with list and graph helpers."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace
from urllib.parse import unquote_plus
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow.parquet as pq
import regex


def parse_xml(text):
    """Return the root element with namespace prefixes stripped, or None if the XML is malformed."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()

    def handle_start_element(tag, attributes):
        local_attrs = {
            name.split(":")[-1]: value
            for name, value in attributes.items()
            if name.split(":")[0] != "xmlns"
        }
        builder.start(tag.split(":")[-1], local_attrs)

    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda tag: builder.end(tag.split(":")[-1])
    try:
        parser.Parse(text or "", True)
    except expat.ExpatError:
        return None
    return builder.close()


@dataclass(eq=False)
class Mapping:
    file: SimpleNamespace
    number: int
    element: Element
    parent: Element

    @property
    def name(self):
        return self.element.get("NAME" if self.file.dialect == "A" else "name")

    @property
    def key(self):
        return self.file.export_id, self.number, self.name

    @cached_property
    def instances(self):
        return self.element.findall(
            "INSTANCE" if self.file.dialect == "A" else "instances/Instance"
        )

    @cached_property
    def transformations(self):
        """Return (name, element) pairs. Reusable dialect A transformations use their instance name."""
        if self.file.dialect == "B":
            container = (
                self.parent
                if self.element.find("transformations") is None
                else self.element
            )
            return [
                (t.get("name"), t)
                for t in container.findall("transformations/AbstractTransformation")
            ]
        local_transformations = [
            (t.get("NAME"), t) for t in self.element.findall("TRANSFORMATION")
        ]
        return local_transformations + [
            (i.get("NAME"), t)
            for i in self.instances
            for t in self.parent.findall("TRANSFORMATION")
            if i.get("REUSABLE") == "YES"
            and equal_non_null(t.get("NAME"), i.get("TRANSFORMATION_NAME"))
        ]


def extract_mappings(file):
    if file.root is None:
        return []
    if file.dialect == "A":
        element_parent_pairs = [
            (m, f)
            for f in file.root.findall("REPOSITORY/FOLDER")
            for m in f.findall("MAPPING")
        ]
    else:
        element_parent_pairs = [(m, file.root) for m in file.root.findall("Mapping")]
    return [
        Mapping(file, number, *pair)
        for number, pair in enumerate(element_parent_pairs, 1)
    ]


class Corpus:
    """The four input tables in a directory. A file's ``root`` is None for malformed XML or an unexpected root tag."""

    def __init__(self, path):
        self.path = str(path)
        self.tables = {
            "exports_a": self._files("exports_a", "A", "POWERMART"),
            "exports_b": self._files("exports_b", "B", "IMX"),
            "workflow_exports": self._files("workflow_exports", None, "POWERMART"),
        }
        self.requests = [SimpleNamespace(**row) for row in self._rows("run_requests")]
        self.workflows = {
            file.workflow_id: file for file in self.tables["workflow_exports"]
        }
        self.exports = self.tables["exports_a"] + self.tables["exports_b"]
        for file in self.exports:
            file.mappings = extract_mappings(file)

    def sound(self, dialects="AB"):
        return [
            file
            for file in self.exports
            if file.root is not None and file.dialect in dialects
        ]

    def histories(self, dialects="AB"):
        """Return the valid exports grouped by dialect and file path, oldest first."""
        exports_by_file = group(
            ((file.dialect, file.file_path), file) for file in self.sound(dialects)
        )
        return [
            sorted(
                files,
                key=lambda file: (
                    file.exported_at is not None,
                    file.exported_at,
                    file.export_id,
                ),
            )
            for files in exports_by_file.values()
        ]

    def mappings(self, dialects="AB"):
        return [mapping for file in self.sound(dialects) for mapping in file.mappings]

    def current_mappings(self, dialects="AB"):
        return [
            mapping
            for files in self.histories(dialects)
            for mapping in files[-1].mappings
        ]

    def _rows(self, table_name):
        return pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist()

    def _files(self, table_name, dialect, root_tag):
        files = [
            SimpleNamespace(**row, dialect=dialect, corpus=self)
            for row in self._rows(table_name)
        ]
        for file in files:
            file.tree = parse_xml(file.xml)
            file.root = (
                file.tree
                if file.tree is not None and file.tree.tag == root_tag
                else None
            )
        return files


def per_mapping(dialects):
    """Turn a per-mapping row generator into a corpus query. ``query.of(mapping)`` returns a single mapping's rows."""

    def decorate(generate_rows):
        def query(corpus):
            return [
                (*([m.file.dialect] if len(dialects) > 1 else []), *m.key, *row)
                for m in corpus.mappings(dialects)
                for row in generate_rows(m)
            ]

        query.of = lambda mapping: list(generate_rows(mapping))
        return query

    return decorate


def equal_non_null(left, right):
    return left is not None and left == right


def values(element, names):
    return tuple(
        None if element is None else element.get(name) for name in names.split()
    )


def first_non_null(*candidates):
    return next((value for value in candidates if value is not None), None)


def min_non_null(candidates):
    return min((value for value in candidates if value is not None), default=None)


def integer(text):
    if (
        text is not None
        and re.fullmatch(r"[-+]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def group(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def join_non_null(strings, separator=","):
    return separator.join(text for text in strings if text is not None)


def join_sorted(strings, separator=","):
    return separator.join(sorted(text for text in strings if text is not None))


def format_edge(src, dst):
    return None if None in (src, dst) else f"{src}->{dst}"


def url_decode(text):
    try:
        return (
            text
            if text is None or re.search("%(?![0-9A-Fa-f]{2})", text)
            else unquote_plus(text, errors="strict")
        )
    except UnicodeDecodeError:
        return text


def split_outside_quotes(text):
    return (text or "").split("'")[::2]


def words(text):
    return {
        token
        for segment in split_outside_quotes(text)
        for token in regex.findall(r"[\p{L}\p{Nd}_]+", segment)
    }


def hops_from(edges, start_nodes):
    """Return the minimum hop count from any of ``start_nodes`` to each reachable node."""
    hops = dict.fromkeys(start_nodes, 0)
    level = 0
    while frontier := {
        dst: level + 1
        for src, dst in edges
        if hops.get(src) == level and dst not in hops
    }:
        hops |= frontier
        level += 1
    return hops


def downstream_distances(edges, node):
    """Return the minimum hop count from ``node`` to each reachable node, over paths of at least one edge."""
    return {
        other: hops + 1
        for other, hops in hops_from(
            edges, [dst for src, dst in edges if src == node]
        ).items()
    }


def find_shortest_path_nodes(edges, start_nodes, target_nodes, max_hops=10):
    """Enumerate paths breadth-first and return the nodes on the shortest paths for each start and target pair."""
    path_nodes = set()
    for start in start_nodes:
        paths, visited = [(start,)], set()
        while paths and len(paths[0]) <= max_hops + 1:
            for path in paths:
                if path[-1] in target_nodes:
                    path_nodes |= {
                        (start, path[-1], node, len(path) - 1, position)
                        for position, node in enumerate(path)
                    }
            visited |= {path[-1] for path in paths}
            paths = [
                (*path, dst)
                for path in paths
                for src, dst in edges
                if src == path[-1] and dst not in visited
            ]
    return path_nodes


def build_main_report_rows(mapping, stages, describe_step, default_groups):
    names = dict.fromkeys(name for stage in stages for name in stage)
    rows = [
        (
            "CREATE_MAPPING",
            mapping.name,
            "Mapping",
            "This is Test Mapping",
            "",
            default_groups,
        )
    ]
    for name in names:
        types, groups = zip(*describe_step(name))
        rows.append(
            (
                "ADD_TRANSFORMATION",
                name,
                min_non_null(types),
                "",
                mapping.name,
                min_non_null(groups),
            )
        )
    rows.append(("LINK_TRANSFORMATION", "", "", "", mapping.name, default_groups))
    return [(step_number, "K1", *row) for step_number, row in enumerate(rows)]


def get_intermediate_nodes(path_nodes):
    return [
        node
        for _, node in sorted(
            (position, node)
            for _, _, node, hops, position in path_nodes
            if 0 < position < hops
        )
    ]


def find_missing_steps(mapping, main_rows, edges, start_nodes, target_nodes):
    hops_from_start = hops_from(edges, start_nodes)
    hops_to_target = hops_from({(dst, src) for src, dst in edges}, target_nodes)
    added_steps = {row[3] for row in main_rows if row[2] == "ADD_TRANSFORMATION"}
    for name in {name for name, _ in mapping.transformations} - added_steps - {None}:
        if not any(name in edge for edge in edges):
            yield name, "unlinked"
        elif name not in hops_from_start:
            yield name, "no_source"
        elif name not in hops_to_target:
            yield name, "no_target"
        elif hops_from_start[name] + hops_to_target[name] > 10:
            yield name, "too_far"
        else:
            yield name, "sequence" if name in start_nodes else "detour"
