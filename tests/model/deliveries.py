"""Expected results for the jobs that write output."""

from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

from tests.model import collection
from tests.model import queries_a as a
from tests.model import queries_b as b
from tests.model.corpus import group, extract_mappings

_SHARED_REPORTS = {
    "Main": "main_report",
    "Source": "source_report",
    "Target": "target_report",
    "Expression": "expression_report",
    "Incoming Fields": "incoming_fields",
    "Filter": "filter_report",
    "Router": "router_report",
    "Aggregator": "aggregator_report",
    "Sorter": "sorter_report",
    "Joiner": "joiner_report",
    "Transformation Lineage": "transformation_lineage",
    "Target Field Mapping": "target_field_mapping",
    "Ports Rename Details": "ports_rename",
}
_DIALECT_B_ONLY_REPORTS = {
    "SQL": "sql_report",
    "Java": "java_report",
    "Lookup": "lookup_report",
    "New Fields": "new_fields",
}
REPORTS = {
    "A": {name: getattr(a, query) for name, query in _SHARED_REPORTS.items()},
    "B": {
        name: getattr(b, query)
        for name, query in (_SHARED_REPORTS | _DIALECT_B_ONLY_REPORTS).items()
    },
}


def to_csv_values(row):
    return tuple(None if value in (None, "") else str(value) for value in row)


def to_csv_records(report_name, rows):
    """Convert report rows to their CSV representation. The Main report's CSV omits the step number."""
    return [
        to_csv_values(row[:3] + row[4:] if report_name == "Main" else row)
        for row in rows
    ]


def record_counts(file):
    return {
        name: sum(len(query.of(m)) for m in file.mappings)
        for name, query in REPORTS[file.dialect].items()
    }


def convert_exports_a(corpus):
    return [
        (file.export_id, *count)
        for file in corpus.sound("A")
        for count in record_counts(file).items()
    ]


def convert_exports_b(corpus):
    return [
        (file.export_id, *count)
        for file in corpus.sound("B")
        for count in record_counts(file).items()
        if count[1]
    ]


def expression_report_through_csv(corpus):
    return [(*row[:2], *to_csv_values(row[2:])) for row in a.expression_report(corpus)]


def verdicts(corpus):
    for table, files in corpus.tables.items():
        for file in files:
            workflow = (
                corpus.workflows.get(file.workflow_id) if table == "exports_a" else None
            )
            if not (file.xml or "").strip(" \t\r\n"):
                status = "empty"
            elif file.root is None:
                status = "malformed" if file.tree is None else "wrong_root"
            elif not (file.mappings if file.dialect else a.extensions(file)):
                status = "no_content"
            elif table == "exports_a" and (workflow is None or workflow.root is None):
                status = "no_workflow"
            else:
                status = "ok"
            yield table, (
                file.export_id if file.dialect else file.workflow_id
            ), file.file_path, status


def _join_requests_to_exports(corpus):
    exports_by_key = {(file.dialect, file.export_id): file for file in corpus.exports}
    return [
        (r, exports_by_key.get((r.dialect, r.export_id)))
        for r in {r.request_id: r for r in corpus.requests}.values()
    ]


def serve_requests(corpus):
    for request, file in _join_requests_to_exports(corpus):
        bundle_name = request.bundle_name or ""
        if (
            request.dialect not in ("A", "B")
            or request.export_id is None
            or not bundle_name.strip(" ")
            or "/" in bundle_name
        ):
            outcome = "bad_request", None, None
        elif file is None or file.root is None:
            outcome = "no_export" if file is None else "bad_export", None, None
        else:
            outcome = "done", len(file.mappings), sum(record_counts(file).values())
        yield request.request_id, request.dialect, request.export_id, request.bundle_name, *outcome


def released_requests(corpus):
    for request, file in _join_requests_to_exports(corpus):
        if file is not None:
            wait_seconds = max(
                0, (file.received_at - request.requested_at) // timedelta(seconds=1)
            )
            yield request.request_id, request.dialect, request.export_id, file.file_path, wait_seconds


def daily_intake(corpus):
    files_by_day = group(
        ((file.dialect, (file.exported_at or file.received_at).date()), file)
        for file in corpus.exports
    )
    for key, files in files_by_day.items():
        late_files = [
            f
            for f in files
            if f.exported_at and f.received_at - f.exported_at > timedelta(hours=24)
        ]
        yield *key, len(files), sum(f.root is None for f in files), len(
            late_files
        ), sum(len(f.mappings) for f in files)


def build_record_table(corpus):
    for dialect, reports in REPORTS.items():
        for name, query in reports.items():
            if rows := query(corpus):
                value_counts = Counter(value for row in rows for value in row[3:])
                char_count = sum(
                    len(str(value)) * count
                    for value, count in value_counts.items()
                    if value is not None
                )
                distinct_counts = len({row[0] for row in rows}), len(
                    {row[:2] for row in rows}
                )
                yield dialect, name, *distinct_counts, len(rows), value_counts[
                    None
                ], value_counts[""], char_count


def build_catalog(corpus):
    for m in corpus.mappings():
        if collection.is_dialect_a(m):
            groups = a.children(m, "GROUP")
        else:
            groups = [
                i
                for _, t in m.transformations
                for i in b.interfaces(t, "Router") + b.interfaces(t, "Union")
            ]
        reports = REPORTS[m.file.dialect]
        connections = [
            row for row in reports["Source"].of(m) + reports["Target"].of(m) if row[1]
        ]
        counts = (
            len(m.transformations),
            len(m.instances),
            collection.count_ports(m),
            len(groups),
        )
        yield m.file.dialect, *m.key, *counts, collection.count_field_links(m), len(
            connections
        )


def merge_current_catalog(corpus):
    for m in corpus.current_mappings():
        yield m.file.dialect, m.file.file_path, m.number, m.name, m.file.export_id, len(
            m.transformations
        )


def file_name(file):
    return f"{file.dialect.lower()}_{file.export_id}.xml"


def mappings_in_folder(corpus):
    for file in corpus.exports:
        if dialect := file.tree is not None and {"POWERMART": "A", "IMX": "B"}.get(
            file.tree.tag
        ):
            for m in extract_mappings(SimpleNamespace(dialect=dialect, root=file.tree)):
                yield file_name(file), dialect, m.number, m.name, len(
                    m.transformations
                ), len(m.instances)
