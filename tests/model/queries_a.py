"""Reference implementations of the dialect A queries."""

from itertools import pairwise

from tests.model.corpus import (
    format_edge,
    group,
    hops_from,
    integer,
    get_intermediate_nodes,
    join_non_null,
    build_main_report_rows,
    find_missing_steps,
    find_shortest_path_nodes,
    per_mapping,
    equal_non_null,
    join_sorted,
    values,
    words,
)


def children(m, tag, transformation_type=None):
    transformations = [
        (name, t)
        for name, t in m.transformations
        if transformation_type in (None, t.get("TYPE"))
    ]
    return [(name, t, child) for name, t in transformations for child in t.findall(tag)]


def connectors(m):
    attribute_names = (
        "FROMINSTANCE FROMINSTANCETYPE FROMFIELD TOINSTANCE TOINSTANCETYPE TOFIELD"
    )
    return [values(c, attribute_names) for c in m.element.findall("CONNECTOR")]


def targets(m):
    return [i for i in m.instances if i.get("TYPE") == "TARGET"]


def group_names(t):
    return (
        join_non_null(g.get("NAME") for g in t.findall("GROUP"))
        if t.get("TYPE") in ("Router", "Union")
        else None
    )


def port_group(t, p):
    port_type = p.get("PORTTYPE")
    if (
        t.get("TYPE") == "Joiner"
        and port_type is not None
        and not port_type.startswith("/MASTER")
    ):
        return "Master" if "/MASTER" in port_type else "Detail"
    return p.get("GROUP")


def extensions(workflow):
    if workflow is None or workflow.root is None:
        return []
    parents = workflow.root.findall("REPOSITORY/FOLDER") + workflow.root.findall(
        "REPOSITORY/FOLDER/WORKFLOW"
    )
    return [
        extension
        for parent in parents
        for extension in parent.findall("SESSION/SESSIONEXTENSION")
    ]


def extract_connections(workflow):
    rows = [
        (
            *values(e, "SINSTANCENAME TYPE"),
            *values(e.find("CONNECTIONREFERENCE"), "CONNECTIONNAME CONNECTIONSUBTYPE"),
        )
        for e in extensions(workflow)
    ]
    return [row for row in rows if row[3] is not None]


def find_connections(m, name):
    connections = extract_connections(m.file.corpus.workflows.get(m.file.workflow_id))
    return [row[2:] for row in connections if equal_non_null(row[0], name)] or [
        (None, None)
    ]


def workflow_connections(corpus):
    return [
        (workflow_id, *row)
        for workflow_id, workflow in corpus.workflows.items()
        for row in extract_connections(workflow)
    ]


def source_definitions(corpus):
    return [
        (
            file.export_id,
            folder.get("NAME"),
            join_non_null(m.get("NAME") for m in folder.findall("MAPPING")),
            *values(source, "BUSINESSNAME NAME DATABASETYPE"),
        )
        for file in corpus.sound("A")
        for folder in file.root.findall("REPOSITORY/FOLDER")
        for source in folder.findall("SOURCE")
    ]


def export_wide_transformations(corpus):
    for file in corpus.sound("A"):
        transformations = [
            (t, m.number)
            for m in file.mappings
            for t in m.element.findall("TRANSFORMATION")
        ]
        transformations += [
            (t, None) for t in file.root.findall("REPOSITORY/FOLDER/TRANSFORMATION")
        ]
        for key in [m.key for m in file.mappings] or [(file.export_id, None, None)]:
            for t, owner_number in transformations:
                yield *key, *values(t, "NAME TYPE"), owner_number


@per_mapping("A")
def mapping_instances(m):
    for i in m.instances:
        attributes = values(
            i,
            "NAME TYPE TRANSFORMATION_NAME TRANSFORMATION_TYPE REUSABLE DBDNAME DESCRIPTION",
        )
        yield m.parent.get("NAME"), *attributes, *values(
            i.find("ASSOCIATED_SOURCE_INSTANCE"), "NAME"
        )


@per_mapping("A")
def port_table(m):
    for name, t, p in children(m, "TRANSFORMFIELD"):
        sizes = map(integer, values(p, "PRECISION SCALE"))
        attributes = values(
            p, "PORTTYPE EXPRESSION EXPRESSIONTYPE SORTDIRECTION REF_FIELD"
        )
        yield name, t.get("TYPE"), *values(
            p, "NAME DATATYPE"
        ), *sizes, *attributes, port_group(t, p)


@per_mapping("A")
def attribute_table(m):
    return [
        (name, t.get("TYPE"), *values(attr, "NAME VALUE"))
        for name, t, attr in children(m, "TABLEATTRIBUTE")
    ]


@per_mapping("A")
def source_report(m):
    for name, _, attr in children(m, "TABLEATTRIBUTE", "Source Qualifier"):
        if attr.get("NAME") == "Source Filter":
            for connection in find_connections(m, name):
                yield name, *connection, name, "", attr.get("VALUE")


@per_mapping("A")
def target_report(m):
    for i in targets(m):
        for connection in find_connections(m, i.get("NAME")):
            yield i.get("NAME"), *connection, i.get("TRANSFORMATION_NAME"), ""


@per_mapping("A")
def expression_report(m):
    for name, _, p in children(m, "TRANSFORMFIELD", "Expression"):
        if p.get("PORTTYPE") == "OUTPUT":
            sizes = map(integer, values(p, "PRECISION SCALE"))
            yield name, "Output Field", *values(p, "NAME DATATYPE"), *sizes, p.get(
                "EXPRESSION"
            )


@per_mapping("A")
def incoming_fields(m):
    ports = children(m, "TRANSFORMFIELD", "Expression")
    passthrough_fields = group(
        (name, p.get("NAME"))
        for name, _, p in ports
        if p.get("PORTTYPE") == "INPUT/OUTPUT"
    )
    for name, fields in passthrough_fields.items():
        yield name, "Include", "Named Fields", join_sorted(fields)


@per_mapping("A")
def filter_report(m):
    settings = children(m, "TABLEATTRIBUTE", "Filter")
    return [
        (name, "Advanced", attr.get("VALUE"))
        for name, _, attr in settings
        if attr.get("NAME") == "Filter Condition"
    ]


@per_mapping("A")
def router_report(m):
    return [
        (name, *values(g, "NAME EXPRESSION"))
        for name, _, g in children(m, "GROUP")
        if "EXPRESSION" in g.attrib
    ]


@per_mapping("A")
def aggregator_report(m):
    return {
        (
            name,
            p.get("NAME"),
            integer(p.get("PRECISION")),
            str(p.get("EXPRESSIONTYPE") == "GROUPBY"),
        )
        for name, _, p in children(m, "TRANSFORMFIELD", "Aggregator")
    }


@per_mapping("A")
def sorter_report(m):
    return {
        (name, *values(p, "NAME SORTDIRECTION"))
        for name, _, p in children(m, "TRANSFORMFIELD", "Sorter")
    }


@per_mapping("A")
def joiner_report(m):
    for name, t, attr in children(m, "TABLEATTRIBUTE", "Joiner"):
        if attr.get("NAME") == "Join Condition":
            condition = attr.get("VALUE")
            operands = (
                (None, None)
                if condition is None
                else condition.split("=", 1) if "=" in condition else ("", condition)
            )
            for join_type in [
                type_attr.get("VALUE")
                for type_attr in t.findall("TABLEATTRIBUTE[@NAME='Join Type']")
            ] or [None]:
                yield name, join_type, *operands


@per_mapping("A")
def port_lineage(m):
    ports = group(
        ((name, t.get("TYPE"), p.get("NAME")), (port_group(t, p), p.get("REF_FIELD")))
        for name, t, p in children(m, "TRANSFORMFIELD")
    )
    rows = set()
    for c in connectors(m):
        from_ports, to_ports = (
            [] if None in endpoint else ports[endpoint] for endpoint in (c[:3], c[3:])
        )
        for from_group, ref_field in from_ports or [(None, None)]:
            resolved_field = c[2]
            if c[1] == "Router" and from_group is not None:
                resolved_field = None if from_group == "INPUT" else ref_field
            for to_group, _ in to_ports or [(None, None)]:
                rows.add(
                    (*c[:2], from_group, c[2], resolved_field, *c[3:5], to_group, c[5])
                )
    return rows


@per_mapping("A")
def transformation_lineage(m):
    return {
        (*row[:3], *row[5:8])
        for row in port_lineage.of(m)
        if row[6] not in (None, "Source Qualifier")
    }


@per_mapping("A")
def target_field_mapping(m):
    links_by_target = group(
        (row[5], format_edge(row[4], row[8]))
        for row in port_lineage.of(m)
        if row[6] == "Target Definition"
    )
    return [
        (name, "Manual", join_sorted(links)) for name, links in links_by_target.items()
    ]


@per_mapping("A")
def ports_rename(m):
    renames = {
        ((*row[:3], *row[5:8]), (row[3], row[8]))
        for row in port_lineage.of(m)
        if None not in (row[3], row[8])
        and row[3] != row[8]
        and row[6] not in (None, "Target Definition")
    }
    return [
        (*link, join_sorted(format_edge(*pair) for pair in pairs))
        for link, pairs in group(renames).items()
    ]


def step_graph(m, blocked="joiner1"):
    target_nodes = {i.get("NAME") for i in targets(m)} - {None}
    nodes = {name for name, _ in m.transformations} - {None} | target_nodes
    edges = {
        (c[0], c[3])
        for c in connectors(m)
        if c[0] in nodes
        and c[3] in nodes
        and c[4] not in (None, "Source Qualifier")
        and c[0] != blocked
    }
    start_nodes = {
        name
        for name, t in m.transformations
        if "Source" in t.get("TYPE", "") or "Sequence" in t.get("TYPE", "")
    }
    return edges, start_nodes - {None}, target_nodes


@per_mapping("A")
def shortest_path_members(m):
    return find_shortest_path_nodes(*step_graph(m))


@per_mapping("A")
def main_report(m):
    path_nodes = shortest_path_members.of(m)
    target_nodes = step_graph(m)[2]
    sources = {
        name for name, t in m.transformations if "Source" in t.get("TYPE", "")
    } - {None}

    def describe_step(step_name):
        for name, t in m.transformations:
            if name == step_name:
                yield (
                    "Source" if t.get("TYPE") == "Source Qualifier" else t.get("TYPE")
                ), group_names(t)
        if step_name in target_nodes:
            yield "target", None

    one_hop_starts = sorted(row[0] for row in path_nodes if row[3] == 1)
    return build_main_report_rows(
        m,
        [
            sorted(sources),
            get_intermediate_nodes(path_nodes),
            one_hop_starts,
            sorted(target_nodes),
        ],
        describe_step,
        None,
    )


@per_mapping("A")
def steps_missing_from_main(m):
    return find_missing_steps(m, main_report.of(m), *step_graph(m))


@per_mapping("A")
def source_to_target_columns(m):
    edges = {((c[0], c[2]), (c[3], c[5])) for c in connectors(m)}
    for name, t in m.transformations:
        ports = t.findall("TRANSFORMFIELD")
        for to_port in ports:
            references = words(to_port.get("EXPRESSION")) | {to_port.get("REF_FIELD")}
            edges |= {
                ((name, p.get("NAME")), (name, to_port.get("NAME")))
                for p in ports
                if p.get("NAME") in references
            }
        if t.get("TYPE") == "Union":
            groups = group((p.get("GROUP"), (name, p.get("NAME"))) for p in ports)
            for input_group in set(groups) - {None, "OUTPUT"}:
                edges |= set(zip(groups[input_group], groups["OUTPUT"]))
    edges = {(src, dst) for src, dst in edges if None not in (*src, *dst)}
    target_columns = {
        (c[3], c[5]) for c in connectors(m) if c[4] == "Target Definition"
    }
    for source in {
        (c[0], c[2]) for c in connectors(m) if c[1] in ("Source Definition", "Sequence")
    }:
        if None not in source:
            yield from (
                (*source, *node, hops)
                for node, hops in hops_from(edges, [source]).items()
                if node in target_columns
            )


@per_mapping("A")
def unlinked_ports(m):
    linked_ports = {
        "input": {(c[3], c[5]) for c in connectors(m)},
        "output": {(c[0], c[2]) for c in connectors(m)},
    }
    return {
        (name, p.get("NAME"), direction)
        for name, _, p in children(m, "TRANSFORMFIELD")
        for direction in linked_ports
        if None not in (name, p.get("NAME"))
        and direction.upper() in p.get("PORTTYPE", "")
        and (name, p.get("NAME")) not in linked_ports[direction]
    }


@per_mapping("A")
def link_type_mismatches(m):
    port_types = group(
        ((row[0], row[2]), row[3:6])
        for row in port_table.of(m)
        if None not in (row[0], row[2])
    )
    rows = set()
    for c in connectors(m):
        for from_type in port_types[c[0], c[2]]:
            for to_type in port_types[c[3], c[5]]:
                for issue, from_value, to_value in zip(
                    ("type", "precision", "scale"), from_type, to_type
                ):
                    if None not in (from_value, to_value) and (
                        from_value != to_value
                        if issue == "type"
                        else to_value < from_value
                    ):
                        rows.add(
                            (
                                c[0],
                                c[2],
                                c[3],
                                c[5],
                                issue,
                                str(from_value),
                                str(to_value),
                            )
                        )
                        break
    return rows


@per_mapping("A")
def unmapped_target_fields(m):
    for name, tables in group(
        values(i, "NAME TRANSFORMATION_NAME") for i in targets(m) if "NAME" in i.attrib
    ).items():
        definitions = [
            d for d in m.parent.findall("TARGET[@NAME]") if d.get("NAME") in tables
        ]
        defined_fields = {
            f.get("NAME") for d in definitions for f in d.findall("TARGETFIELD[@NAME]")
        }
        mapped_fields = defined_fields & {c[5] for c in connectors(m) if c[3] == name}
        yield name, len(defined_fields), len(mapped_fields), join_sorted(
            defined_fields - mapped_fields
        )


def reusable_usage(corpus):
    definitions = group(
        ((file.repository, folder.get("NAME"), name), (file, folder))
        for *_, file in corpus.histories("A")
        for folder in file.root.findall("REPOSITORY/FOLDER")
        for name in {t.get("NAME") for t in folder.findall("TRANSFORMATION")}
    )
    for key, locations in definitions.items():
        usages = [
            m
            for file, folder in locations
            for m in file.mappings
            for i in m.instances
            if m.parent is folder
            and i.get("REUSABLE") == "YES"
            and equal_non_null(key[2], i.get("TRANSFORMATION_NAME"))
        ]
        yield *key, len({file.export_id for file, _ in locations}), len(usages), len(
            set(usages)
        )


def mapping_patterns(corpus):
    patterns = group(
        (
            join_sorted(
                {format_edge(row[1], row[4]) for row in transformation_lineage.of(m)}
            ),
            m.file.repository,
        )
        for m in corpus.current_mappings("A")
    )
    return [
        (pattern, len(repositories), len(set(repositories) - {None}))
        for pattern, repositories in patterns.items()
    ]


def mapping_version_diff(corpus):
    def build_snapshot(file):
        snapshot = {}
        for m in file.mappings:
            for name, t in m.transformations:
                properties = snapshot.setdefault(
                    (m.parent.get("NAME"), m.name, name), set()
                )
                properties.add(("type", t.get("TYPE")))
                for p in t.findall("TRANSFORMFIELD"):
                    sizes = map(integer, values(p, "PRECISION SCALE"))
                    properties.add(
                        (*values(p, "NAME DATATYPE PORTTYPE EXPRESSION"), *sizes)
                    )
                properties |= {
                    ("group", *values(g, "NAME EXPRESSION")) for g in t.findall("GROUP")
                }
                properties |= {
                    ("setting", *values(attr, "NAME VALUE"))
                    for attr in t.findall("TABLEATTRIBUTE")
                }
        return snapshot

    for history in corpus.histories("A"):
        for previous, current in pairwise(history):
            before = build_snapshot(previous)
            after = build_snapshot(current)
            for key in before | after:
                if before.get(key) != after.get(key):
                    change_type = (
                        "added"
                        if key not in before
                        else "removed" if key not in after else "changed"
                    )
                    yield current.file_path, current.export_id, previous.export_id, *key, change_type


def session_check(corpus):
    def get_extensions_and_connections(sessions, instance):
        matches = [
            e
            for s in sessions
            for e in s.findall("SESSIONEXTENSION")
            if e.get("SINSTANCENAME") == instance
        ]
        return matches, {
            c.get("CONNECTIONNAME")
            for e in matches
            for c in e.findall("CONNECTIONREFERENCE")
        } - {None, ""}

    for m in corpus.current_mappings("A"):
        root = getattr(corpus.workflows.get(m.file.workflow_id), "root", None)
        sessions = [] if root is None else list(root.iter("SESSION"))
        mapping_sessions = [
            s for s in sessions if equal_non_null(s.get("MAPPINGNAME"), m.name)
        ]
        qualifiers = [
            i
            for i in m.instances
            if "Source Qualifier" in i.get("TRANSFORMATION_TYPE", "")
        ]
        for instance in {i.get("NAME") for i in qualifiers + targets(m)} - {None}:
            session_extensions, connections = get_extensions_and_connections(
                mapping_sessions, instance
            )
            checks = {
                "workflow": root is not None,
                "session": mapping_sessions,
                "extension": session_extensions,
                "connection": connections,
            }
            status = next(
                (f"no_{check}" for check, passed in checks.items() if not passed), "ok"
            )
            other_connection_count = len(
                get_extensions_and_connections(sessions, instance)[1] - connections
            )
            yield *m.key, instance, (
                "ambiguous" if len(connections) > 1 else status
            ), join_sorted(connections), other_connection_count
