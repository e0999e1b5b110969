"""Tests for the physical plan properties required to run at scale."""

import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from flowatlas.cli import get_named_queries
from flowatlas.jobs.conversion import iter_pending_chunks
from flowatlas.jobs.requests import prefilter_requested_exports
from flowatlas.operators import lineage_a, reports_a, versions
from flowatlas.plans import collection, queries_a, queries_b
from flowatlas.sources import dialect_a
from flowatlas.sources.tables import SCHEMAS, read_table
from flowatlas.streaming.requests import match_requests
from tests.documents import element, export_a, make_input_df
from tests.rows import assert_rows_equal, get_physical_plan, collect_tuples

# These queries run several jobs and materialize intermediate tables, so they have no single plan.
MULTI_STAGE_QUERIES = {
    "mapping_clusters",
    "port_type_prediction",
    "mapping_version_diff",
}
MULTI_STAGE_QUERIES |= {
    "table_impact",
    "migration_groups",
    "column_origins",
    "mapping_run_order",
}
PYTHON_TRAVERSAL_QUERIES = {
    "schema_variants",
    "schema_paths",
    "unread_paths",
    "inferred_schema",
    "elements_at_any_depth",
}
SINGLE_PLAN_QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if not name.startswith("deliveries") and query.__name__ not in MULTI_STAGE_QUERIES
}
GROUPING_QUERY_NAMES = """incoming_fields aggregator_report sorter_report port_lineage transformation_lineage target_field_mapping
    ports_rename link_type_mismatches broken_links sql_text_lineage""".split()
PER_MAPPING_QUERIES = [
    name
    for name, query in SINGLE_PLAN_QUERIES.items()
    if query.__name__ in GROUPING_QUERY_NAMES
]


@pytest.fixture(scope="module")
def many_files(spark, sample, tmp_path_factory):
    """Repartition each sample table into one file per core so that it is scanned like a large dataset."""
    data_dir = tmp_path_factory.mktemp("many_files")
    for name in SCHEMAS:
        df = spark.read.parquet(f"{sample.path}/{name}.parquet")
        df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_each_table_is_read_and_parsed_once(spark, many_files, settings, name):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    plan = get_physical_plan(SINGLE_PLAN_QUERIES[name](spark, many_files))
    scanned_tables = re.findall(r"FileScan .*?/(\w+)\.parquet", plan)
    # Each JVM parse is followed by a strict fallback parse of the files it did not handle.
    uses_python_traversal = (
        SINGLE_PLAN_QUERIES[name].__name__ in PYTHON_TRAVERSAL_QUERIES
    )
    assert (
        plan.count("from_xml(")
        == plan.count("read_strictly(")
        == (0 if uses_python_traversal else len(scanned_tables))
    )
    assert len(scanned_tables) == len(set(scanned_tables))
    assert ("MapInArrow" in plan) == uses_python_traversal
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "query",
    [
        queries_a.main_report,
        queries_a.source_to_target_columns,
        queries_a.expression_report,
        queries_b.main_report,
        queries_b.source_to_target_columns,
        queries_b.source_report,
        collection.dependency_levels,
    ],
)
def test_per_mapping_searches_do_not_shuffle(spark, many_files, query):
    assert count_shuffles(query(spark, many_files)) == 0


@pytest.mark.parametrize("name", PER_MAPPING_QUERIES)
def test_per_mapping_grouping_and_deduplication_do_not_shuffle(
    spark, sample, many_files, name
):
    assert (
        count_shuffles(SINGLE_PLAN_QUERIES[name](spark, many_files))
        == count_shuffles(SINGLE_PLAN_QUERIES[name](spark, sample.path))
        == 0
    )


def test_lineage_for_32000_ports_completes_within_a_minute(spark):
    ports = "".join(
        element("TRANSFORMFIELD", NAME=f"p{n}", GROUP="g") for n in range(16_000)
    )
    endpoint_attrs = {
        "FROMINSTANCE": "a",
        "TOINSTANCE": "b",
        "FROMINSTANCETYPE": "Sorter",
        "TOINSTANCETYPE": "Sorter",
    }
    connectors = (
        element(
            "CONNECTOR",
            FROMFIELD=f"p{n}",
            TOFIELD=f"p{(n + 1) % 16_000}",
            **endpoint_attrs,
        )
        for n in range(16_000)
    )
    transformations = (
        element("TRANSFORMATION", ports, NAME=name, TYPE="Sorter") for name in "ab"
    )
    mappings_df = dialect_a.mappings(
        make_input_df(
            spark,
            "exports_a",
            export_a(element("MAPPING", *transformations, *connectors)),
        )
    )
    start_time = time.monotonic()
    reports = lineage_a.port_lineage, lineage_a.ports_rename, reports_a.sorter_report
    assert [report(mappings_df).count() for report in reports] == [16_000, 1, 32_000]
    assert time.monotonic() - start_time < 60


def test_filtering_requested_and_pending_exports_does_not_shuffle_xml(
    spark, many_files, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    exports_df, requests_df = (
        read_table(spark, many_files, name) for name in ("exports_a", "run_requests")
    )
    filtered_df = prefilter_requested_exports(exports_df, requests_df, "A")
    assert (
        count_shuffles(filtered_df) == 0
        and 0 < filtered_df.count() < exports_df.count()
    )

    chunks = []
    for chunk_df in iter_pending_chunks(
        exports_df,
        exports_df.filter("export_id % 3 = 0").select("export_id"),
        part_size=50,
    ):
        assert count_shuffles(chunk_df) == 0
        chunks.append(collect_tuples(chunk_df, "export_id"))
    assert max(map(len, chunks)) <= 50
    assert_rows_equal(
        sum(chunks, []),
        collect_tuples(exports_df.filter("export_id % 3 != 0"), "export_id"),
    )


def test_rank_limits_are_applied_before_shuffle(spark, many_files):
    plan = get_physical_plan(collection.largest_mappings(spark, many_files))
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 3


def test_matching_requests_reads_no_xml(spark, many_files):
    tables = (
        read_table(spark, many_files, name)
        for name in ("run_requests", "exports_a", "exports_b")
    )
    assert "xml" not in get_physical_plan(match_requests(*tables))


def test_skewed_workflow_key_triggers_adaptive_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    df = spark.range(300_000, numPartitions=16).selectExpr("id", "'t' AS object_name")
    objects_df = df.selectExpr("*", "if(id % 3 = 0, 0, id) AS workflow_id")
    joined_df = reports_a.with_connections(
        objects_df, df.selectExpr("id AS workflow_id", "object_name", "id AS name")
    )
    totals_df = joined_df.agg(count("name"), F.max("id"))
    assert collect_tuples(totals_df) == [(300_000, 299_999)]
    assert "skew=true" in get_physical_plan(totals_df)


def test_consecutive_versions_are_paired_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    timestamp_expr = "CASE WHEN id < 20000 THEN NULL WHEN id < 40000 THEN timestamp_seconds(0) ELSE timestamp_seconds(id) END"
    history_df = spark.range(60_000).selectExpr(
        "string(id % 2) AS file_path",
        f"{timestamp_expr} AS exported_at",
        "id AS export_id",
    )
    gaps_df = (
        versions.pair_consecutive_versions(history_df)
        .groupBy(expr("export_id - previous_export_id"))
        .count()
    )
    assert collect_tuples(gaps_df) == [(2, 59_998)]
