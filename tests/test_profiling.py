"""Tests for schema inference and profiling of XML files."""

from pyspark.sql.types import ArrayType, StructType
from flowatlas.plans import collection
from tests.documents import element, export_a, write_tables
from tests.rows import assert_rows_equal, collect_tuples


def test_inferred_nesting_matches_spark_schema_inference(spark, sample):
    def flatten_schema(data_type, path):
        element_type = (
            data_type.elementType if isinstance(data_type, ArrayType) else data_type
        )
        if not isinstance(element_type, StructType):
            yield path, "value"
            return
        yield path, "struct" if element_type is data_type else "array<struct>"
        for field in element_type:
            yield from flatten_schema(field.dataType, f"{path}.{field.name}")

    xml_rdd = spark.sparkContext.parallelize([file.xml for file in sample.sound("A")])
    inferred_df = collection.inferred_schema(spark, sample.path).filter(
        "table_name = 'exports_a'"
    )
    column_types = dict(collect_tuples(inferred_df, "column_name", "data_type"))
    assert {
        name: data_type if "struct" in data_type else "value"
        for name, data_type in column_types.items()
    } == dict(
        flatten_schema(
            spark.read.xml(xml_rdd, rowTag="POWERMART", inferSchema=False).schema,
            "POWERMART",
        )
    )
    assert (
        column_types[
            "POWERMART.REPOSITORY.FOLDER.MAPPING.TRANSFORMATION.TRANSFORMFIELD._PRECISION"
        ]
        == "bigint"
    )


def test_unread_paths_lists_paths_missing_from_read_schemas(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        exports_a=[export_a(element("MAPPING", element("NOTE"), NAME="m", OWNER="x"))],
    )
    assert_rows_equal(
        collect_tuples(collection.unread_paths(spark, data_dir), "node_path"),
        [
            ("POWERMART/REPOSITORY/FOLDER/MAPPING/NOTE",),
            ("POWERMART/REPOSITORY/FOLDER/MAPPING/@OWNER",),
        ],
    )
