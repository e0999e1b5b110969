"""Test each report on a synthetic mapping against manually derived expected records."""

import pytest

from flowatlas.plans import queries_a, queries_b
from tests.documents import element, export_a, workflow, write_tables
from tests.rows import assert_rows_equal


def make_table_attribute(name, value):
    return element("TABLEATTRIBUTE", NAME=name, VALUE=value)


def make_port(name, **attributes):
    return element("TRANSFORMFIELD", NAME=name, **attributes)


def make_transformation_a(name, transformation_type, *children):
    return element("TRANSFORMATION", *children, NAME=name, TYPE=transformation_type)


def make_transformation_b(name, transformation_type, *children, **attributes):
    return element(
        "AbstractTransformation",
        *children,
        name=name,
        type=transformation_type,
        **attributes,
    )


EXPORT_A = export_a(
    make_transformation_a(
        "shared", "Filter", make_table_attribute("Filter Condition", " N > 0 ")
    ),
    make_transformation_a(
        "unused", "Filter", make_table_attribute("Filter Condition", "FALSE")
    ),
    element(
        "MAPPING",
        make_transformation_a(
            "read", "Source Qualifier", make_table_attribute("Source Filter", "")
        ),
        make_transformation_a("read_all", "Source Qualifier"),
        make_transformation_a(
            "calc",
            "Expression",
            make_port("b", PORTTYPE="INPUT/OUTPUT"),
            make_port("C", PORTTYPE="INPUT/OUTPUT"),
            make_port(
                "o",
                PORTTYPE="OUTPUT",
                DATATYPE="decimal",
                PRECISION="010",
                SCALE="",
                EXPRESSION="b\r\n+ C",
            ),
        ),
        make_transformation_a(
            "route",
            "Router",
            element("GROUP", NAME="INPUT"),
            element("GROUP", NAME="BIG", EXPRESSION="o > 9"),
        ),
        make_transformation_a(
            "total",
            "Aggregator",
            make_port("k", EXPRESSIONTYPE="GROUPBY", PRECISION="5"),
            make_port("n"),
            make_port("n"),
        ),
        make_transformation_a(
            "sort", "Sorter", make_port("k", SORTDIRECTION="DESCENDING"), make_port("n")
        ),
        make_transformation_a(
            "join",
            "Joiner",
            make_table_attribute("Join Condition", "a = b AND c=d"),
            make_table_attribute("Join Type", "Normal Join"),
        ),
        make_transformation_a(
            "glue", "Joiner", make_table_attribute("Join Condition", "TRUE")
        ),
        element("INSTANCE", NAME="keep", TRANSFORMATION_NAME="shared", REUSABLE="YES"),
        element("INSTANCE", NAME="write", TYPE="TARGET", TRANSFORMATION_NAME="SALES"),
        NAME="m",
    ),
)

CONNECTION = element(
    "defaultConfigs/DSORuntimeConfig",
    connectInfo="connection:pooled:DB",
    connectionName="dwh",
)
TRANSFORMATIONS_B = [
    make_transformation_b(
        "read", "source:SourceTx", element("anonymousDso", CONNECTION, name="ORDERS")
    ),
    make_transformation_b("write", "target:TargetTx", dso="file"),
    make_transformation_b("keep", "filter:FilterTx", filterCondition="N+%3E+0"),
    make_transformation_b(
        "join", "joiner:JoinerTx", joinCondition="A+%3D+B", joinType="FullOuter"
    ),
    make_transformation_b("glue", "joiner:JoinerTx", joinCondition="A%3DB"),
    make_transformation_b(
        "find",
        "lookup:LookupTx",
        element("anonymousDso", name="RATES"),
        updateDynamicCacheCondition="true",
    ),
    make_transformation_b(
        "call", "sqltx:SqlTx", sqlQuery="CALL f()", active="true", maxOutRowCount="600"
    ),
    make_transformation_b(
        "code",
        "javatx:JavaTx",
        element(
            "javaInterfaces/JavaDataInterface",
            element(
                "javaFields/JavaField",
                name="at",
                type="types%2Fdate%2Ftime",
                precision="29",
            ),
            name="Output",
        ),
        onInputRowMethodSnippet="\tn++;\n",
    ),
    make_transformation_b(
        "calc",
        "expression:ExpressionTx",
        element(
            "expressionInterface/ExpressionDataInterface/expressionFields",
            element("ExpressionField", name="b", expression="b", input="true"),
            element("ExpressionField", name="[a]", input="true"),
            element("ExpressionField", name="o", expression="b+%2B+1", type="integer"),
        ),
    ),
    make_transformation_b(
        "sort",
        "sorter:SorterTx",
        element(
            "sorterDataInterface/SorterDataInterface/sorterFields",
            element("SorterField", id="1", name="n"),
            element("SorterField", id="01", name="k"),
        ),
        element(
            "sortKeys/fieldRefs/SortKeyFieldRef/fieldRef", transformationField="01"
        ),
    ),
]
EXPORT_B = element(
    "IMX",
    element("Mapping", element("transformations", *TRANSFORMATIONS_B), name="m"),
    element(
        "FlatByteDataSource",
        element("defaultGenerator", id="file"),
        element(
            "defaultReaderConfig",
            sourceFileName="in.csv",
            **{"sourceFileDirectory.": "/data"},
        ),
        element("defaultWriterConfig", targetFileName="out.csv"),
    ),
)

EXPECTED_RECORDS = {
    queries_a.source_report: [("read", "dwh", "DB", "read", "", "")],
    queries_a.target_report: [("write", None, None, "SALES", "")],
    queries_a.filter_report: [("keep", "Advanced", " N > 0 ")],
    queries_a.expression_report: [
        ("calc", "Output Field", "o", "decimal", 10, None, "b\r\n+ C")
    ],
    queries_a.incoming_fields: [("calc", "Include", "Named Fields", "C,b")],
    queries_a.router_report: [("route", "BIG", "o > 9")],
    queries_a.aggregator_report: [
        ("total", "k", 5, "True"),
        ("total", "n", None, "False"),
    ],
    queries_a.sorter_report: [("sort", "k", "DESCENDING"), ("sort", "n", None)],
    queries_a.joiner_report: [
        ("join", "Normal Join", "a ", " b AND c=d"),
        ("glue", None, "", "TRUE"),
    ],
    queries_b.source_report: [("read", "dwh", "pooled:DB", "ORDERS")],
    queries_b.target_report: [("write", "", "FlatFile", "out.csv", "/data")],
    queries_b.filter_report: [("keep", "Advanced", "N+%3E+0")],
    queries_b.joiner_report: [("join", "FullOuter", "B", "A"), ("glue", "", "", "")],
    queries_b.lookup_report: [
        ("find", "No", None, "RATES", "", None, None, "No", "No", "true", None)
    ],
    queries_b.sql_report: [("call", "", "CALL f()", "", "true", "", None, 600, "", "")],
    queries_b.java_report: [
        ("code", None, None, "", "", None, None, "\tn++;\n", None, "")
    ],
    queries_b.new_fields: [("code", "at", "Output", "date%2Ftime", 29, "")],
    queries_b.expression_report: [
        ("calc", "Output Field", "o", "integer", None, "0", "b+%2B+1")
    ],
    queries_b.incoming_fields: [("calc", "Include", "Named Fields", "[a], b")],
    queries_b.sorter_report: [("sort", "k", "Ascending")],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        exports_a=[{"xml": EXPORT_A, "workflow_id": 1}],
        exports_b=[EXPORT_B],
        workflow_exports=[workflow(read="dwh", WRITE="other")],
    )


@pytest.mark.parametrize(
    "report",
    EXPECTED_RECORDS,
    ids=lambda report: f"{report.__name__}_{report.__module__[-1]}",
)
def test_report_returns_expected_records(spark, tables, report):
    assert_rows_equal(
        report(spark, tables),
        [(1, 1, "m", *record) for record in EXPECTED_RECORDS[report]],
    )
