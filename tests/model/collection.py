"""Reference implementations of the queries that span both dialects."""

from collections import Counter
from functools import cache
from itertools import product

import regex

from tests.model import queries_a as a
from tests.model import queries_b as b
from tests.model.corpus import (
    url_decode,
    downstream_distances,
    group,
    hops_from,
    integer,
    per_mapping,
    split_outside_quotes,
    values,
)

FLAGS = {
    "A": [
        "Expression",
        "Filter",
        "Router",
        "Union",
        "Joiner",
        "Aggregator",
        "Sorter",
        "Lookup Procedure",
    ],
    "B": [
        "expression",
        "filter",
        "router",
        "uniontx",
        "joiner",
        "aggregator",
        "sorter",
        "lookup",
        "sqltx",
        "javatx",
    ],
}


def is_dialect_a(m):
    return m.file.dialect == "A"


def get_dialect_queries(m):
    return a if is_dialect_a(m) else b


def count_field_links(m):
    return (
        len(a.connectors(m))
        if is_dialect_a(m)
        else sum(row[3] is not None for row in b.port_instances.of(m))
    )


def count_ports(m):
    return len((a.port_table if is_dialect_a(m) else b.port_catalog).of(m))


@per_mapping("AB")
def transformation_inventory(m):
    for name, t in m.transformations:
        if is_dialect_a(m):
            full_type = t.get("TYPE")
            yield name, full_type, (
                full_type.split(" ")[0]
                if full_type and full_type.find(" ") >= 2
                else full_type
            ), a.group_names(t)
        else:
            yield name, t.get("type"), b.kind(t), b.group_names(t)


@per_mapping("AB")
def feature_flags(m):
    rows = transformation_inventory.of(m)
    present_types = {row[1 if is_dialect_a(m) else 2] for row in rows}
    flags = [name in present_types for name in FLAGS[m.file.dialect]]
    yield len(rows), len({row[1] for row in rows} - {None}), *flags, *(
        [False, False] if is_dialect_a(m) else []
    )


def largest_mappings(corpus):
    for repository, mappings in group(
        (m.file.repository, m) for m in corpus.current_mappings()
    ).items():
        mappings.sort(
            key=lambda m: (
                -count_field_links(m),
                -len(m.instances),
                m.file.dialect,
                *m.key[:2],
            )
        )
        for rank, m in enumerate(mappings[:5], 1):
            yield repository, rank, m.file.dialect, *m.key, len(
                m.instances
            ), count_field_links(m)


def connection_usage(corpus):
    usages = []
    for m in corpus.current_mappings():
        usages += [
            (row[1], ("source", m))
            for row in get_dialect_queries(m).source_report.of(m)
        ]
        usages += [
            (row[1], ("target", m))
            for row in get_dialect_queries(m).target_report.of(m)
        ]
        usages += (
            []
            if is_dialect_a(m)
            else [(row[2], ("lookup", m)) for row in b.lookup_report.of(m)]
        )
    for name, references in group(usage for usage in usages if usage[0]).items():
        roles, mappings = zip(*references)
        repositories = {m.file.repository for m in mappings} - {None}
        yield name, *map(roles.count, ("source", "target", "lookup")), len(
            set(mappings)
        ), len(repositories)


def expression_function_usage(corpus):
    calls_by_function = group(
        ((m.file.dialect, name.upper()), (m, row_index))
        for m in corpus.mappings()
        for row_index, row in enumerate(get_dialect_queries(m).expression_report.of(m))
        for segment in split_outside_quotes(
            row[-1] if is_dialect_a(m) else url_decode(row[-1])
        )
        for name, open_paren in regex.findall(
            r"([\p{L}\p{Nd}_]+)[ \t\r\n]*(\(?)", segment
        )
        if open_paren
    )
    return [
        (*key, len(calls), len(set(calls)), len({m for m, _ in calls}))
        for key, calls in calls_by_function.items()
    ]


def dialect_parity(corpus):
    for key, mappings in group(
        ((m.file.repository, m.name), m) for m in corpus.current_mappings()
    ).items():
        mappings_a, mappings_b = [m for m in mappings if is_dialect_a(m)], [
            m for m in mappings if not is_dialect_a(m)
        ]
        links_a = {
            (r[0], r[3])
            for m in mappings_a
            for r in a.transformation_lineage.of(m)
            if r[1] != "Source Definition"
        }
        links_a = {link for link in links_a if None not in link}
        links_b = {(r[0], r[3]) for m in mappings_b for r in b.instance_lineage.of(m)}
        status = (
            "only_a"
            if not mappings_b
            else (
                "only_b"
                if not mappings_a
                else "same" if links_a == links_b else "different"
            )
        )
        if None not in key:
            yield *key, status, len(links_a & links_b), len(links_a - links_b), len(
                links_b - links_a
            )


@per_mapping("AB")
def broken_links(m):
    issues = set()
    transformations = {name for name, _ in m.transformations} - {None}
    if is_dialect_a(m):
        instances = {i.get("NAME") for i in m.instances} - {None}
        ports = {(row[0], row[2]) for row in a.port_table.of(m) if row[2] is not None}
        for name, field in [
            endpoint
            for c in a.connectors(m)
            for endpoint in ((c[0], c[2]), (c[3], c[5]))
        ]:
            if name not in instances:
                issues.add(("unknown_instance", name, name))
            elif name in transformations and (name, field) not in ports:
                issues.add(("unknown_port", name, field))
        instance_names = {
            i.get("NAME") for i in m.instances if i.get("TYPE") == "TRANSFORMATION"
        }
    else:
        instances = {i.get("id") for i in m.instances} - {None}
        ports = {row[2] for row in b.port_instances.of(m)}
        for i in m.instances:
            linked_ids = {
                link.get("toInstance")
                for link in i.findall("fromOutlineLinks/OutlineLink")
            }
            issues |= {
                ("unknown_instance", i.get("name"), missing_id)
                for missing_id in linked_ids - instances
            }
        for name, _, _, from_port, _, to_ports in b.port_instances.of(m):
            linked_ids = {from_port} - {None} | set((to_ports or "").split(" ")) - {""}
            issues |= {
                ("unknown_port", name, missing_id) for missing_id in linked_ids - ports
            }
        instance_names = {i.get("name") for i in m.instances}
    return issues | {
        ("unknown_transformation", name, name)
        for name in instance_names - transformations
    }


def build_instance_graph(m):
    nodes = {i.get("NAME" if is_dialect_a(m) else "name") for i in m.instances} - {None}
    edges = (
        {(c[0], c[3]) for c in a.connectors(m)}
        if is_dialect_a(m)
        else b.get_outline_edges(m)
    )
    return nodes, {edge for edge in edges if set(edge) <= nodes}


@per_mapping("AB")
def dependency_levels(m):
    nodes, edges = build_instance_graph(m)
    cyclic_nodes = {node for node in nodes if node in downstream_distances(edges, node)}
    blocked_by_cycle = hops_from(edges, cyclic_nodes)

    @cache
    def compute_level(node):
        return max(
            (compute_level(src) + 1 for src, dst in edges if dst == node), default=0
        )

    return [
        (
            node,
            None if node in blocked_by_cycle else compute_level(node),
            node in cyclic_nodes,
        )
        for node in nodes
    ]


@per_mapping("AB")
def full_build_order(m):
    sorted_rows = sorted(
        dependency_levels.of(m),
        key=lambda row: (float("inf") if row[1] is None else row[1], row[0]),
    )
    return [
        (position, name, level)
        for position, (name, level, _) in enumerate(sorted_rows, 1)
    ]


@per_mapping("AB")
def step_edges(m):
    edges, start_nodes, target_nodes = get_dialect_queries(m).step_graph(
        m, blocked=None
    )
    return [(src, dst, src in start_nodes, dst in target_nodes) for src, dst in edges]


def tables(m, role):
    if is_dialect_a(m):
        step_tables = [
            values(i, "NAME TRANSFORMATION_NAME")
            for i in m.instances
            if i.get("TYPE") == role.upper()
        ]
    else:
        steps = [(name, t) for name, t in m.transformations if b.kind(t) == role]
        step_tables = [
            (name, d.get("name"))
            for name, t in steps
            for d in t.findall("anonymousDso") + b.flat_files(m, t)
        ]
    return [(step, table.upper()) for step, table in step_tables if table is not None]


def table_lineage(corpus):
    edge_counts = Counter()
    for m in corpus.current_mappings():
        edges = build_instance_graph(m)[1]
        pairs = product(tables(m, "source"), tables(m, "target"))
        edge_counts.update(
            {
                (source, target)
                for (s, source), (t, target) in pairs
                if t in downstream_distances(edges, s)
            }
        )
    return [(*edge, count) for edge, count in edge_counts.items()]


def table_column_lineage(corpus):
    edge_counts = Counter()
    for m in corpus.current_mappings():
        source_tables, target_tables = group(tables(m, "source")), group(
            tables(m, "target")
        )
        edge_counts.update(
            {
                (source_table, source_field.upper(), target_table, target_field.upper())
                for source, source_field, target, target_field, _ in get_dialect_queries(
                    m
                ).source_to_target_columns.of(
                    m
                )
                for source_table in source_tables[source]
                for target_table in target_tables[target]
            }
        )
    return [(*edge, count) for edge, count in edge_counts.items()]


def column_origins(corpus):
    edges = {
        (row[:2], row[2:4])
        for row in table_column_lineage(corpus)
        if row[:2] != row[2:4]
    }
    target_columns = {column for _, column in edges}
    origins = {column for column, _ in edges} - target_columns
    rows = [
        (*column, *origin, hops)
        for origin in origins
        for column, hops in downstream_distances(edges, origin).items()
    ]
    return rows + [
        (*column, None, None, None)
        for column in target_columns - {row[:2] for row in rows}
    ]


def extract_table_definitions(file):
    if file.dialect == "A":
        definitions = [
            (d, f"{role}FIELD")
            for role in ("SOURCE", "TARGET")
            for d in file.root.iter(role)
        ]
        attribute_names = "NAME DATATYPE PRECISION SCALE"
    else:
        definitions = [
            (d, "StructuralFeature")
            for d in file.root.iter()
            if d.tag in ("FlatByteDataSource", "anonymousDso")
        ]
        attribute_names = "name none precision scale"
    for definition, tag in definitions:
        columns = [
            row
            for column in definition.iter(tag)
            if (row := values(column, attribute_names))[0] is not None
        ]
        if columns and (table := values(definition, attribute_names)[0]) is not None:
            yield table.upper(), group(
                (name.upper(), (dtype, *map(integer, sizes)))
                for name, dtype, *sizes in columns
            )


def data_dictionary(corpus):
    for table, schemas in group(
        pair
        for files in corpus.histories()
        for pair in extract_table_definitions(files[-1])
    ).items():
        for column in set().union(*schemas):
            definitions = [schema[column] for schema in schemas if column in schema]
            types, precisions, scales = distinct_values = [
                set(attr_values) - {None} for attr_values in zip(*sum(definitions, []))
            ]
            missing_count = len(schemas) - len(definitions)
            sizes = (
                min(precisions, default=None),
                max(precisions, default=None),
                max(scales, default=None),
            )
            has_conflict = missing_count > 0 or max(map(len, distinct_values)) > 1
            yield table, column, len(definitions), missing_count, ",".join(
                sorted(types)
            ), *sizes, has_conflict


def extract_source_tables(m):
    """Return the tables a mapping reads. A single regex is enough for the simple SQL in the sample data."""
    table_names = {table for _, table in tables(m, "source")}
    queries = []
    for _, t in m.transformations:
        for setting, value in (
            values(s, "NAME VALUE") for s in t.findall("TABLEATTRIBUTE")
        ):
            table_names |= (
                {value.upper()}
                if setting == "Lookup table name" and value is not None
                else set()
            )
            queries += [value] * (
                setting in ("Sql Query", "SQL Query", "Lookup Sql Override")
            )
        queries += [
            element.get("sqlQuery") for element in (t, *t.findall("anonymousDso"))
        ]
        table_names |= {
            d.get("name").upper()
            for d in t.findall("anonymousDso[@name]")
            if d.get("filterCondition")
        }
    table_names.update(
        regex.findall(
            r'(?<=FROM ")[^"]+|(?<=FROM )\w+', ";".join(filter(None, queries)).upper()
        )
    )
    return (
        table_names
        if is_dialect_a(m)
        else table_names | {table for _, table in tables(m, "lookup")}
    )


def mapping_run_order(corpus):
    mappings = corpus.current_mappings()
    writers = group((table, m) for m in mappings for _, table in tables(m, "target"))
    dependencies = {
        (m, writer)
        for m in mappings
        for table in extract_source_tables(m)
        for writer in writers[table]
    }
    upstream = {m: set(hops_from(dependencies, [m])) for m in mappings}
    strong_components = {
        m: {other for other in upstream[m] if m in upstream[other]} for m in mappings
    }

    @cache
    def compute_wave(m):
        return 1 + max(map(compute_wave, upstream[m] - strong_components[m]), default=0)

    return [
        (m.file.dialect, *m.key, compute_wave(m), len(strong_components[m]))
        for m in mappings
    ]


def elements_at_any_depth(corpus):
    attributes_by_table = {
        "exports_a": {
            "TRANSFORMATION": "NAME TYPE - - - -",
            "INSTANCE": "NAME TYPE - - - -",
            "CONNECTOR": "FROMINSTANCE FROMINSTANCETYPE FROMFIELD TOINSTANCE TOINSTANCETYPE TOFIELD",
        },
        "exports_b": dict.fromkeys(
            ["AbstractTransformation", "Instance"], "name type - - - -"
        ),
        "workflow_exports": {"SESSIONEXTENSION": "SINSTANCENAME TYPE - - - -"},
    }

    def extract_elements(node, owner, attributes_by_tag):
        if node.tag in attributes_by_tag:
            reference = (
                node.find("CONNECTIONREFERENCE")
                if node.tag == "SESSIONEXTENSION"
                else None
            )
            connection = values(reference, "CONNECTIONNAME CONNECTIONSUBTYPE")
            yield node.tag, *owner, *values(
                node, attributes_by_tag[node.tag]
            ), *connection
        if node.tag in (
            "MAPPING",
            "MAPPLET",
            "WORKFLOW",
            "WORKLET",
            "FOLDER",
            "Mapping",
            "Mapplet",
        ):
            owner = node.tag, node.get("NAME" if node.tag.isupper() else "name")
        for child in node:
            yield from extract_elements(child, owner, attributes_by_tag)

    return [
        (table, file.export_id if file.dialect else file.workflow_id, *row)
        for table, files in corpus.tables.items()
        for file in files
        if file.root is not None
        for row in extract_elements(file.root, (None, None), attributes_by_table[table])
    ]


def summarize_reachability(edges):
    for node in {node for edge in edges for node in edge}:
        distances = downstream_distances(edges, node)
        hops = [distance for other, distance in distances.items() if other != node]
        yield node, hops.count(1), len(hops), max(hops, default=0), node in distances


def components(edges):
    undirected_edges = {*edges, *(edge[::-1] for edge in edges)}
    unvisited = {node for node, _ in undirected_edges}
    while unvisited:
        component = set(hops_from(undirected_edges, [min(unvisited)]))
        yield from ((node, min(unvisited), len(component)) for node in component)
        unvisited -= component


def table_impact(corpus):
    return summarize_reachability([row[:2] for row in table_lineage(corpus)])


def migration_groups(corpus):
    return components([row[:2] for row in table_lineage(corpus)])


def schema_paths(corpus):
    def walk(element, path, is_repeated):
        yield path, is_repeated
        yield from ((f"{path}/@{name}", False) for name in element.attrib)
        tag_counts = Counter(child.tag for child in element)
        for child in element:
            yield from walk(child, f"{path}/{child.tag}", tag_counts[child.tag] > 1)

    for table, files in corpus.tables.items():
        nodes_by_path = group(
            (path, (file_index, is_repeated))
            for file_index, file in enumerate(files)
            if file.root is not None
            for path, is_repeated in walk(file.root, file.root.tag, False)
        )
        for path, nodes in nodes_by_path.items():
            yield table, path, len({file_index for file_index, _ in nodes}), len(
                nodes
            ), any(is_repeated for _, is_repeated in nodes)
