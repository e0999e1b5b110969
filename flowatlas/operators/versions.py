"""Select the latest export of each file and diff consecutive versions.

Versions of a ``file_path`` are ordered by ``exported_at`` (nulls first) and then by
``export_id``. Invalid exports do not count as versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    flatten,
    lag,
    md5,
    rank,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from flowatlas.sources.documents import IS_VALID
from flowatlas.storage import materialize

FILE_KEY = ("dialect", "file_path")
VERSION_ORDER_COLUMNS = ("exported_at", "export_id")

# SQL that serializes the type, ports, groups and settings of transformation ``t`` to an array of JSON strings.
_TRANSFORMATION_CONTENT_SQL = """
    concat(
        array(to_json(struct(t.type AS type))),
        transform(t.ports, p -> to_json(struct(array(
            p.name, p.data_type, string(p.precision), string(p.scale),
            p.port_type, p.expression) AS port))),
        transform(t.groups, g -> to_json(struct(array(g.name, g.condition) AS `group`))),
        transform(t.settings, s -> to_json(struct(array(s.name, s.value) AS setting))))"""


def filter_latest_exports(df: DataFrame) -> DataFrame:
    """Keep the rows from the latest export of each file.

    Spark applies the rank filter within each task before the shuffle, so only one version per task
    is shuffled, even for a file with many versions.
    """
    version_window = Window.partitionBy(*FILE_KEY).orderBy(
        *(desc_nulls_last(column) for column in VERSION_ORDER_COLUMNS)
    )
    return (
        df.withColumn("version_rank", rank().over(version_window))
        .filter("version_rank = 1")
        .drop("version_rank")
    )


def current_mappings(scanned: DataFrame, *select_exprs: str) -> DataFrame:
    """Return the mappings of the latest exports, with their export metadata and the given SQL ``select_exprs``.

    Takes the output of a dialect's ``scan``, since a newer export without mappings still supersedes an
    older one. The expressions are evaluated first, so that only their results are shuffled.
    """
    projected = scanned.filter(IS_VALID).selectExpr(
        *FILE_KEY,
        *VERSION_ORDER_COLUMNS,
        "repository",
        "mapping_no",
        "mapping_name",
        *select_exprs,
    )
    return filter_latest_exports(projected).filter("mapping_no IS NOT NULL")


def pair_consecutive_versions(versions: DataFrame) -> DataFrame:
    """Each ``export_id`` but the first of its ``file_path``, with its ``previous_export_id``.

    One file may have more versions than a task should sort. So all versions are cut into even ranges.
    Within a range each looks at its neighbour, and the first of a range takes the last of the range
    before, from a table with one row per file and range.
    """
    repartitioned = versions.select(
        "file_path", *VERSION_ORDER_COLUMNS
    ).repartitionByRange("file_path", *VERSION_ORDER_COLUMNS)
    with_partition_id = materialize(
        repartitioned.withColumn("range_no", spark_partition_id())
    )
    partition_window = Window.partitionBy("file_path", "range_no").orderBy(
        *VERSION_ORDER_COLUMNS
    )
    partition_pairs = with_partition_id.select(
        "file_path",
        "export_id",
        lag("export_id").over(partition_window).alias("previous_export_id"),
    )

    partition_bounds = with_partition_id.groupBy("file_path", "range_no").agg(
        F.min(struct(*VERSION_ORDER_COLUMNS)).alias("first"),
        F.max(struct(*VERSION_ORDER_COLUMNS)).alias("last"),
    )
    boundary_window = Window.partitionBy("file_path").orderBy("range_no")
    boundary_pairs = partition_bounds.select(
        "file_path",
        "first.export_id",
        lag("last.export_id").over(boundary_window).alias("previous_export_id"),
    )
    return partition_pairs.unionByName(boundary_pairs).filter(
        "previous_export_id IS NOT NULL"
    )


def diff_versions(scanned_a: DataFrame) -> DataFrame:
    """Return the transformations ``added``, ``removed`` or ``changed`` by each dialect A export of a file.

    A transformation is identified by its folder, mapping and name. Its type, ports, groups and settings are
    compared as sets, so ordering, duplicates and layout are ignored. Content is hashed before the shuffle.
    """
    key_columns = ("folder_name", "mapping_name", "transformation_name")
    transformations = (
        scanned_a.filter(IS_VALID)
        .selectExpr("*", "explode_outer(transformations) AS t")
        .selectExpr(
            "*",
            "t.name AS transformation_name",
            f"if(t IS NULL, NULL, transform({_TRANSFORMATION_CONTENT_SQL}, fact -> md5(fact))) AS facts",
        )
    )
    content_hashes = sort_array(array_distinct(flatten(collect_list("facts"))))
    digest = when(count("facts") > 0, md5(array_join(content_hashes, "")))
    digests = materialize(
        transformations.groupBy("file_path", *VERSION_ORDER_COLUMNS, *key_columns).agg(
            digest.alias("digest")
        )
    )

    version_pairs = pair_consecutive_versions(
        digests.select("file_path", *VERSION_ORDER_COLUMNS).distinct()
    )
    unpivoted_pairs = version_pairs.selectExpr(
        "*",
        "stack(2, export_id, true, previous_export_id, false) AS (side_id, is_later)",
    )
    non_null_digests = digests.filter("digest IS NOT NULL").selectExpr(
        "export_id AS side_id", *key_columns, "digest"
    )
    digest_pairs = (
        unpivoted_pairs.join(non_null_digests, "side_id")
        .groupBy("file_path", "export_id", "previous_export_id", *key_columns)
        .agg(
            expr("max(if(is_later, digest, NULL)) AS later"),
            expr("max(if(is_later, NULL, digest)) AS earlier"),
        )
    )
    return digest_pairs.filter("later IS DISTINCT FROM earlier").selectExpr(
        "* EXCEPT (later, earlier)",
        "CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
    )
