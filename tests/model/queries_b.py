"""Dialect B queries."""

from tests.model.corpus import (
    format_edge,
    url_decode,
    first_non_null,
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

GROUPED_FAMILIES = ("Joiner", "Router", "Union", "Sql", "Java")
UNGROUPED_FAMILIES = (
    "Sorter",
    "Filter",
    "Expression",
    "Aggregator",
    "Sequence",
    "UpdateStrategy",
)
FEATURES_XPATH = "ownedCapabilityTypes/ComplexType/features/StructuralFeature"


def get_family_prefix(family):
    return "sequenceGen" if family == "Sequence" else family[0].lower() + family[1:]


def interfaces(t, family):
    container_tag = get_family_prefix(family) + (
        "Interfaces" if family in (*GROUPED_FAMILIES, "Sequence") else "Interface"
    )
    return t.findall(
        f"{'sorterDataInterface' if family == 'Sorter' else container_tag}/{family}DataInterface"
    )


def fields(t, family):
    return [
        (i, f)
        for i in interfaces(t, family)
        for f in i.findall(f"{get_family_prefix(family)}Fields/{family}Field")
    ]


def kind(t):
    qualified_type = t.get("type")
    return (
        None
        if qualified_type is None
        else qualified_type.split(":")[0] if ":" in qualified_type else ""
    )


def kinds(m, transformation_name):
    return {
        kind(t)
        for name, t in m.transformations
        if equal_non_null(name, transformation_name)
    }


def filter_transformations_by_type(m, qualified_type):
    return [
        (name, t) for name, t in m.transformations if t.get("type") == qualified_type
    ]


def group_names(t):
    if t.get("type") in ("router:RouterTx", "uniontx:UnionTx"):
        return join_non_null(
            i.get("name") for i in interfaces(t, "Router") + interfaces(t, "Union")
        )
    return None


def data_type(f):
    return f.get("type") and f.get("type").split("%2F", 1)[-1]


def flat_files(m, t):
    files = m.parent.findall("FlatByteDataSource")
    return [
        f
        for f in files
        if equal_non_null(t.get("dso"), *values(f.find("defaultGenerator"), "id"))
    ]


def file_settings(f):
    reader_settings = values(
        f.find("defaultReaderConfig"), "sourceFileName sourceFileDirectory."
    )
    return *reader_settings, *values(
        f.find("defaultWriterConfig"), "targetFileName targetFileDirectory."
    )


def connection(t):
    return values(
        t.find("anonymousDso/defaultConfigs/DSORuntimeConfig"),
        "connectInfo connectionName",
    )


def catalog(m, t):
    """Yield (family, group name, element) for each field or feature that a port of ``t`` can reference."""
    for family in (*GROUPED_FAMILIES, *UNGROUPED_FAMILIES):
        for i, f in fields(t, family):
            yield family, (
                i.get("name") or None if family in GROUPED_FAMILIES else None
            ), f
    for data_object in [
        *t.findall("anonymousDso"),
        *(f.find("defaultGenerator") for f in flat_files(m, t)),
    ]:
        for feature in data_object.findall(FEATURES_XPATH):
            yield None, None, feature


def schema_variants(corpus):
    for file in corpus.sound("B"):
        max_counts = [
            max(len(parent.findall(tag)) for parent in file.root.iter())
            for tag in (
                "OutlineLink",
                "NestedPort",
                "SortKeyFieldRef",
                "TransformationFieldRef",
            )
        ]
        paths = (
            ".//anonymousDso[@tableDefinition]",
            ".//anonymousDso[@tableDefinitions]",
            ".//DSORuntimeConfig[@connectInfo]",
            "transformations",
        )
        cardinalities = (("none", "one", "many")[min(n, 2)] for n in max_counts)
        yield file.export_id, *cardinalities, *(
            file.root.find(path) is not None for path in paths
        )


@per_mapping("B")
def flat_file_objects(m):
    for name, t in m.transformations:
        yield from (
            (name, t.get("type"), f.get("name"), *file_settings(f))
            for f in flat_files(m, t)
        )


@per_mapping("B")
def relational_objects(m):
    for name, t in m.transformations:
        for table in t.findall("anonymousDso"):
            table_id = first_non_null(
                *values(table, "tableDefinitions tableDefinition")
            )
            yield name, t.get("type"), table.get("name"), table_id, *(
                text or "" for text in connection(t)
            )


@per_mapping("B")
def port_catalog(m):
    for name, t in m.transformations:
        yield from (
            (name, group_name, *values(f, "name id"))
            for _, group_name, f in catalog(m, t)
        )


@per_mapping("B")
def port_instances(m):
    for i in m.instances:
        for port in i.findall("ports/TransformationFieldPort"):
            yield i.get("name"), False, *values(
                port, "id fromPort transformationField toPorts"
            )
            for nested in port.findall("children/NestedPort"):
                yield i.get("name"), True, *values(
                    nested, "id fromPort structuralFeature"
                ), nested.get("toPorts", "")


@per_mapping("B")
def instance_links(m):
    for i in m.instances:
        for link in i.findall("fromOutlineLinks/OutlineLink") or [None]:
            yield *values(i, "id name"), *values(link, "toInstance")


def data_objects(m, type_substring):
    for name, t in m.transformations:
        if type_substring in t.get("type", ""):
            for source_file, source_dir, target_file, target_dir in map(
                file_settings, flat_files(m, t)
            ):
                yield name, "", "FlatFile", source_file, first_non_null(
                    target_file, source_file
                ), first_non_null(target_dir, source_dir)
            for table in t.findall("anonymousDso"):
                connect_info, connection_name = (text or "" for text in connection(t))
                yield name, connection_name, connect_info.split(":", 1)[-1], table.get(
                    "name"
                ), table.get("name"), None


@per_mapping("B")
def source_report(m):
    return {row[:4] for row in data_objects(m, "SourceTx")}


@per_mapping("B")
def target_report(m):
    return {(*row[:3], *row[4:]) for row in data_objects(m, "TargetTx")}


@per_mapping("B")
def expression_report(m):
    for name, t in m.transformations:
        for _, f in fields(t, "Expression"):
            field_name, expression = values(f, "name expression")
            if None not in (field_name, expression) and field_name != expression:
                yield name, "Output Field", field_name, data_type(f), integer(
                    f.get("precision")
                ), "0", expression


@per_mapping("B")
def incoming_fields(m):
    inputs = group(
        (name, f.get("name"))
        for name, t in m.transformations
        for _, f in fields(t, "Expression")
        if f.get("input") == "true"
    )
    return [
        (name, "Include", "Named Fields", join_sorted(field_names, ", "))
        for name, field_names in inputs.items()
    ]


@per_mapping("B")
def new_fields(m):
    for name, t in m.transformations:
        for i, f in fields(t, "Java") + fields(t, "Sql"):
            if i.get("name") == "Output":
                yield name, f.get("name"), "Output", data_type(f), integer(
                    f.get("precision")
                ), ""


@per_mapping("B")
def filter_report(m):
    return [
        (name, "Advanced", t.get("filterCondition"))
        for name, t in filter_transformations_by_type(m, "filter:FilterTx")
    ]


@per_mapping("B")
def router_report(m):
    for name, t in filter_transformations_by_type(m, "router:RouterTx"):
        for i in interfaces(t, "Router"):
            if "dataCondition" in i.attrib:
                yield name, *values(i, "name dataCondition")


@per_mapping("B")
def aggregator_report(m):
    for name, t in m.transformations:
        group_by_ids = {
            key.get("transformationField")
            for key in t.findall("groupByFields/fields/TransformationFieldRef")
        }
        for _, f in fields(t, "Aggregator"):
            yield name, f.get("name"), integer(f.get("precision")), str(
                f.get("id") in group_by_ids - {None}
            )


@per_mapping("B")
def sorter_report(m):
    for name, t in m.transformations:
        for sort_key in t.findall("sortKeys/fieldRefs/SortKeyFieldRef/fieldRef"):
            for _, f in fields(t, "Sorter"):
                if equal_non_null(sort_key.get("transformationField"), f.get("id")):
                    yield name, f.get("name"), "Ascending"


@per_mapping("B")
def joiner_report(m):
    for name, t in filter_transformations_by_type(m, "joiner:JoinerTx"):
        condition = t.get("joinCondition")
        detail, separator, rest = (condition or "").partition("+")
        yield name, t.get("joinType", ""), *(
            (None, None)
            if condition is None
            else (rest[4:], detail) if separator else ("", "")
        )


@per_mapping("B")
def lookup_report(m):
    for name, t in filter_transformations_by_type(m, "lookup:LookupTx"):
        table, query, condition = values(
            t.find("anonymousDso"), "name sqlQuery filterCondition"
        )
        dynamic_cache, return_port = values(t, "updateDynamicCacheCondition returnPort")
        cache_settings = "No", "No" if dynamic_cache == "true" else "Yes", dynamic_cache
        match_policy = t.get("multipleMatchHandling", "")
        yield name, "No", connection(t)[
            1
        ], table, match_policy, query, condition, *cache_settings, return_port


@per_mapping("B")
def sql_report(m):
    for name, t in filter_transformations_by_type(m, "sqltx:SqlTx"):
        query, active, continue_on_error, max_rows = values(
            t, "sqlQuery active isContinueOnErrorSelected maxOutRowCount"
        )
        yield name, "", query, "", active, "", continue_on_error, integer(
            max_rows
        ), "", ""


@per_mapping("B")
def java_report(m):
    snippet_attrs = "importPackagesSnippet helperCodeSnippet onInputRowMethodSnippet onEndOfDataMethodSnippet"
    for name, t in filter_transformations_by_type(m, "javatx:JavaTx"):
        yield name, *values(t, "active scope"), "", "", *values(t, snippet_attrs), ""


def get_outline_edges(m):
    links = instance_links.of(m)
    return {
        (name, i.get("name"))
        for _, name, to_id in links
        for i in m.instances
        if equal_non_null(to_id, i.get("id"))
    }


@per_mapping("B")
def instance_lineage(m):
    return {
        (src, src_type, "", dst, dst_type)
        for src, dst in get_outline_edges(m)
        for src_type in kinds(m, src)
        for dst_type in kinds(m, dst)
    }


@per_mapping("B")
def port_lineage(m):
    names_by_field = group(
        ((name, field_id), (name, port_name, group_name))
        for name, group_name, port_name, field_id in port_catalog.of(m)
        if None not in (name, field_id)
    )
    resolved_ports = [
        (port, names)
        for port in port_instances.of(m)
        for names in names_by_field[port[0], port[4]]
    ]
    names_by_port_id = group(
        (port[2], names) for port, names in resolved_ports if port[2] is not None
    )
    return {
        (port[2], *names, *upstream, to_id, *downstream)
        for port, names in resolved_ports
        for upstream in names_by_port_id[port[3]] or [(None,) * 3]
        for to_id in [port_id for port_id in (port[5] or "").split(" ") if port_id]
        or [None]
        for downstream in names_by_port_id[to_id] or [(None,) * 3]
    }


def typed_links(m):
    for row in port_lineage.of(m):
        for from_type in kinds(m, row[4]):
            for to_type in kinds(m, row[1]):
                yield (row[4], from_type, row[6], row[1], to_type, row[3]), (
                    row[0],
                    row[5],
                    row[2],
                )


@per_mapping("B")
def transformation_lineage(m):
    return {link for link, _ in typed_links(m)}


@per_mapping("B")
def ports_rename(m):
    renames = {
        (link, (port_id, old_name, new_name))
        for link, (port_id, old_name, new_name) in typed_links(m)
        if None not in (old_name, new_name)
        and old_name != new_name
        and link[4] not in (None, "target")
    }
    return [
        (*link, join_sorted(format_edge(*port[1:]) for port in ports))
        for link, ports in group(renames).items()
    ]


@per_mapping("B")
def target_field_mapping(m):
    edges_by_target = group(
        (row[8], format_edge(row[2], row[9]))
        for row in port_lineage.of(m)
        if "target" in kinds(m, row[8])
    )
    return [
        (name, "Manual", join_sorted(edges)) for name, edges in edges_by_target.items()
    ]


@per_mapping("B")
def lineage_gaps(m):
    outline_edges, port_edges = (
        {(row[0], row[3]) for row in query.of(m)}
        for query in (instance_lineage, transformation_lineage)
    )
    return [
        (*edge, "outline" if edge in outline_edges else "ports")
        for edge in outline_edges ^ port_edges
    ]


def step_graph(m, blocked="joiner1"):
    links = instance_lineage.of(m)
    targets = {name for name, t in m.transformations if kind(t) == "target"} - {None}
    sources = {row[0] for row in links if row[1] == "source"}
    return {(row[0], row[3]) for row in links if row[0] != blocked}, sources, targets


@per_mapping("B")
def shortest_path_members(m):
    return find_shortest_path_nodes(*step_graph(m))


@per_mapping("B")
def main_report(m):
    def describe_step(step_name):
        return [
            (kind(t), group_names(t) or "")
            for name, t in m.transformations
            if name == step_name
        ]

    _, sources, targets = step_graph(m)
    target_instances = targets & {i.get("name") for i in m.instances}
    return build_main_report_rows(
        m,
        [
            sorted(sources),
            get_intermediate_nodes(shortest_path_members.of(m)),
            sorted(target_instances),
        ],
        describe_step,
        "",
    )


@per_mapping("B")
def steps_missing_from_main(m):
    return find_missing_steps(m, main_report.of(m), *step_graph(m))


def main_report_preview(corpus):
    for row in sorted(main_report(corpus), key=lambda row: (row[0], row[1], row[3]))[
        :20
    ]:
        texts = (row[5], row[6], row[7], row[9], row[10])
        yield row[0], row[1], row[3], *(
            text[:17] + "..." if text and len(text) > 20 else text for text in texts
        )


@per_mapping("B")
def source_to_target_columns(m):
    edges, sources, targets = set(), set(), set()
    ports_by_field = group(
        ((row[0], row[4]), row[2:4])
        for row in port_instances.of(m)
        if None not in (row[0], row[2], row[4])
    )
    for name, t in m.transformations:
        step_ports = [
            (family, f, *port)
            for family, _, f in catalog(m, t)
            for port in ports_by_field[name, f.get("id")]
        ]
        referenced_names = {
            f: words(url_decode(f.get("expression"))) for _, f, _, _ in step_ports
        }
        for family, f, port, from_port in step_ports:
            edges.add((from_port, port))
            if "name" in f.attrib and kind(t) in ("source", "sequence", "target"):
                (targets if kind(t) == "target" else sources).add(
                    (name, f.get("name"), port)
                )
            for _, other_field, other_port, _ in step_ports:
                is_passthrough = f.get("input") == other_field.get(
                    "output"
                ) == "true" and equal_non_null(f.get("name"), other_field.get("name"))
                if family in ("Joiner", "Router", "Union") and is_passthrough:
                    edges.add((port, other_port))
                if (
                    family in ("Expression", "Aggregator")
                    and f.get("name") in referenced_names[other_field]
                ):
                    edges.add((port, other_port))
    hops_by_column_pair = group(
        ((*source[:2], *target[:2]), hops[target[2]])
        for source in sources
        for hops in [hops_from(edges, [source[2]])]
        for target in targets
        if target[2] in hops
    )
    return [(*names, min(hops)) for names, hops in hops_by_column_pair.items()]
