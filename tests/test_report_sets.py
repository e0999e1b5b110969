"""Tests that writing all reports together prunes unused data from scans without changing the output records."""

import re

import pytest

from flowatlas.jobs import conversion
from flowatlas.jobs.record_table import RecordTable
from flowatlas.plans.deliveries import STANDARD_REPORT_OPTIONS
from flowatlas.plans.inputs import read_delivered_files
from flowatlas.sources import workflows
from flowatlas.storage import staged
from tests.documents import element, export_a, make_input_df, workflow
from tests.model import deliveries as model
from tests.rows import assert_rows_equal, get_physical_plan, collect_tuples
from tests.samples import DIALECT_A_XML, DIALECT_B_XML


def get_read_schemas(parsed):
    return {
        name: re.search("ReadSchema: (.*)", get_physical_plan(build_report()))[1]
        for name, build_report in parsed.reports.items()
    }


def find_reports_reading_field(schemas, field):
    return {
        name for name, schema in schemas.items() if re.search(rf"\b{field}:", schema)
    }


def test_dialect_a_reports_prune_unused_columns(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    connections_df = workflows.parse_connections(
        make_input_df(spark, "workflow_exports", workflow(write="dwh"))
    )
    with conversion.parsed_a(
        make_input_df(spark, "exports_a", DIALECT_A_XML),
        connections_df,
        STANDARD_REPORT_OPTIONS,
    ) as parsed:
        schemas = get_read_schemas(parsed)
    assert find_reports_reading_field(schemas, "ports") == {
        "Expression",
        "Incoming Fields",
        "Aggregator",
        "Sorter",
    }
    assert find_reports_reading_field(schemas, "settings") == {
        "Source",
        "Filter",
        "Joiner",
    }
    assert find_reports_reading_field(schemas, "groups") == {"Main", "Router"}
    assert find_reports_reading_field(schemas, "to_field") == {
        "Transformation Lineage",
        "Target Field Mapping",
        "Ports Rename Details",
    }
    assert not find_reports_reading_field(schemas, "description")


def test_dialect_b_reports_prune_unused_columns(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    with conversion.parsed_b(
        make_input_df(spark, "exports_b", DIALECT_B_XML), STANDARD_REPORT_OPTIONS
    ) as parsed:
        schemas = get_read_schemas(parsed)
    field_level_reports = {
        "Aggregator",
        "Sorter",
        "Expression",
        "New Fields",
        "Incoming Fields",
    }
    assert find_reports_reading_field(schemas, "interfaces") == {
        "Main",
        "Router",
        *field_level_reports,
    }
    assert find_reports_reading_field(schemas, "settings") == {
        "Filter",
        "SQL",
        "Java",
        "Lookup",
        "Joiner",
    }
    assert find_reports_reading_field(schemas, "table") == {
        "Source",
        "Target",
        "Lookup",
    }
    assert not find_reports_reading_field(schemas, "nested_ports")


def test_record_table_does_not_stage_files_without_mappings(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.debug.maxToStringFields": "1000"})
    staged_calls = []

    def staged_spy(df):
        staged_calls.append(
            (
                collect_tuples(df, "dialect", "export_id", "mapping_no"),
                get_physical_plan(df).count("from_xml("),
            )
        )
        return staged(df)

    monkeypatch.setattr(conversion, "staged", staged_spy)
    # The malformed XML is synthetic test data.
    xml_docs = (
        DIALECT_A_XML,
        DIALECT_B_XML,
        None,
        "",
        "<cut",
        export_a(),
        element("IMX"),
    )
    record_table = RecordTable(spark, str(tmp_path))
    record_table.build(
        *(
            make_input_df(spark, name, *xml_docs)
            for name in ("exports_a", "exports_b", "workflow_exports")
        )
    )
    assert staged_calls == [([("A", 1, 1)], 1), ([("B", 2, 1)], 1)]
    assert set(
        collect_tuples(record_table.summary(), "dialect", "exports", "mappings")
    ) == {("A", 1, 1), ("B", 1, 1)}


@pytest.mark.parametrize("tables", ["dirty", "empty"])
def test_record_table_preserves_all_cells_of_dirty_and_duplicate_exports(
    spark, request, tmp_path, tables
):
    corpus = request.getfixturevalue(tables)
    exports_a, exports_b, workflow_exports = read_delivered_files(spark, corpus.path)
    record_table = RecordTable(spark, str(tmp_path))
    record_table.build(
        exports_a.union(exports_a),
        exports_b.union(exports_b),
        workflow_exports,
        STANDARD_REPORT_OPTIONS,
    )
    actual = [
        (
            row.dialect,
            row.report,
            row.export_id,
            row.mapping_no,
            row.mapping_name,
            *row.texts,
        )
        for row in record_table.records()
        .selectExpr("*", "map_values(cells) AS texts")
        .collect()
    ]
    expected = [
        (
            dialect,
            name,
            *row[:3],
            *(None if cell is None else str(cell) for cell in row[3:]),
        )
        for dialect, reports in model.REPORTS.items()
        for name, query in reports.items()
        for row in query(corpus)
    ]
    assert_rows_equal(actual, expected * 2)
