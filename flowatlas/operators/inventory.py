"""Transformation inventory and size statistics for mappings in both dialects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
)

from flowatlas.functions.text import first_word
from flowatlas.nested import DIALECT_KEY
from flowatlas.operators import flatten_a, flatten_b
from flowatlas.operators.versions import current_mappings

# Feature name -> (dialect A type, dialect B kind).
FEATURES = {
    "expression": ("Expression", "expression"),
    "filter": ("Filter", "filter"),
    "router": ("Router", "router"),
    "union": ("Union", "uniontx"),
    "joiner": ("Joiner", "joiner"),
    "aggregator": ("Aggregator", "aggregator"),
    "sorter": ("Sorter", "sorter"),
    "lookup": ("Lookup Procedure", "lookup"),
    "sql": (None, "sqltx"),
    "java": (None, "javatx"),
}

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 registers give a standard error of 0.8%, with near-exact results at low cardinalities.
_HLL_LG_CONFIG_K = 14
# The maximum relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_transformation_inventory(
    mappings_a: DataFrame, mappings_b: DataFrame
) -> DataFrame:
    """Return one row per transformation with its raw type, short type and, for routers and unions, group names."""
    dialects = [
        (mappings_a, first_word("t.type"), flatten_a.GROUP_NAMES),
        (mappings_b, "t.kind", flatten_b.GROUP_NAMES),
    ]
    inventory_a, inventory_b = (
        mappings.selectExpr(*DIALECT_KEY, "explode(transformations) AS t").selectExpr(
            *DIALECT_KEY,
            "t.name AS transformation_name",
            "t.type AS raw_type",
            f"{short_type} AS short_type",
            f"{group_names} AS group_names",
        )
        for mappings, short_type, group_names in dialects
    )
    return inventory_a.unionByName(inventory_b)


def compute_feature_flags(mappings_a: DataFrame, mappings_b: DataFrame) -> DataFrame:
    """Return one row per mapping, flagging the :data:`FEATURES` it uses. These determine which reports it needs."""

    def select_flags(
        mappings: DataFrame, field: str, type_names: Sequence[str | None]
    ) -> DataFrame:
        predicates = [
            (
                f"array_contains(transformations.{field}, '{name}') IS TRUE"
                if name
                else "false"
            )
            for name in type_names
        ]
        return mappings.selectExpr(
            *DIALECT_KEY,
            "bigint(size(transformations)) AS transformations",
            "bigint(size(array_distinct(array_compact(transformations.type)))) AS distinct_types",
            *(
                f"{predicate} AS has_{feature}"
                for feature, predicate in zip(FEATURES, predicates, strict=True)
            ),
        )

    types, kinds = zip(*FEATURES.values(), strict=True)
    return select_flags(mappings_a, "type", types).unionByName(
        select_flags(mappings_b, "kind", kinds)
    )


def find_largest_mappings(
    scanned_a: DataFrame, scanned_b: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` current mappings per repository, ranked by field link count, then instance count.

    Each task keeps only its local top N before the shuffle, so very large repositories do not cause skew.
    """
    instance_count = "bigint(size(instances)) AS instances"
    linked_port_count = f"size(array_compact({flatten_b.INSTANCE_PORTS}.from_port))"
    sizes_a = current_mappings(
        scanned_a, instance_count, "bigint(size(connectors)) AS field_links"
    )
    sizes_b = current_mappings(
        scanned_b, instance_count, f"bigint({linked_port_count}) AS field_links"
    )
    size_window = Window.partitionBy("repository").orderBy(
        desc("field_links"), desc("instances"), "dialect", "export_id", "mapping_no"
    )
    ranked = sizes_a.unionByName(sizes_b).withColumn(
        "size_rank", row_number().over(size_window)
    )
    return ranked.filter(col("size_rank") <= top_n).select(
        "repository", "size_rank", *DIALECT_KEY, "instances", "field_links"
    )


def estimate_mapping_size_quantiles(
    mappings_a: DataFrame,
    mappings_b: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of the port count per mapping for each dialect, using a mergeable quantile sketch."""
    field_count_b = f"aggregate(transformations, 0, (total, t) -> total + size({flatten_b.CATALOG_ENTRIES}))"
    sizes_a = mappings_a.selectExpr(
        "dialect", "bigint(size(flatten(transformations.ports))) AS ports"
    )
    sizes_b = mappings_b.selectExpr("dialect", f"bigint({field_count_b}) AS ports")
    quantiles = percentile_approx(
        "ports", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        sizes_a.unionByName(sizes_b)
        .groupBy("dialect")
        .agg(
            count("*").alias("mappings"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("sizes"),
        )
        .selectExpr("dialect", "mappings", "explode(sizes) AS (percentile, ports)")
        .select("dialect", "percentile", "mappings", "ports")
    )


def estimate_distinct_names(mappings_a: DataFrame) -> DataFrame:
    """Return each repository's exact port count and approximate distinct counts of port names and expressions."""

    def approx_distinct_sql(column: str) -> str:
        # HLL sketches ignore empty strings, so hash the values first to include them in the count.
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_HLL_LG_CONFIG_K}))"

    ports = mappings_a.selectExpr(
        "repository", "inline(flatten(transformations.ports))"
    )
    return ports.groupBy("repository").agg(
        count("*").alias("ports"),
        expr(approx_distinct_sql("name")).alias("port_names"),
        expr(approx_distinct_sql("expression")).alias("expressions"),
    )
