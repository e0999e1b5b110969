"""Port type prediction and mapping clustering, trained on the collection to support a migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, inline, lit

from flowatlas.nested import MAPPING_KEY
from flowatlas.operators.versions import current_mappings
from flowatlas.storage import materialize

# Transformation types whose counts form a dialect A mapping's feature vector, and the subset that adds branches.
STEP_TYPES = (
    "Source Qualifier",
    "Expression",
    "Filter",
    "Router",
    "Joiner",
    "Union",
    "Aggregator",
    "Sorter",
    "Lookup Procedure",
)
BRANCHING_TYPES = ("Joiner", "Union", "Router")

# SQL for the features used to predict a port's type: the full name, its last token, and that token without
# the numeric or ``_output`` suffix that the tool appends to copied ports.
_NAME_FEATURES_SQL = """
    map('name', upper(port_name),
        'last word', substring_index(upper(port_name), '_', -1),
        'stem', substring_index(regexp_replace(upper(port_name), '(_OUTPUT|[0-9 ])++$', ''), '_', -1))"""
# Pseudocount of negative examples added to each rule to down-weight rare features.
_CONFIDENCE_SMOOTHING = 2


def extract_typed_port_names(scanned_a: DataFrame) -> DataFrame:
    """Return the ``export_id``, ``port_name`` and ``data_type`` of each named port in the current exports."""
    typed_ports_sql = "transform(flatten(transformations.ports), p -> struct(p.name AS port_name, p.data_type AS data_type))"
    ports = current_mappings(scanned_a, f"{typed_ports_sql} AS ports").select(
        "export_id", inline("ports")
    )
    return ports.filter("port_name IS NOT NULL")


def learn_type_rules(examples: DataFrame) -> DataFrame:
    """Learn a decision list (Rivest, 1987) from counts of ``ports`` per ``port_name`` and ``data_type``.

    Each feature yields one rule that predicts its most frequent type, with that type's smoothed relative
    frequency as ``confidence``. The model is a DataFrame, so it scales with the number of names in the collection.
    """
    features = examples.filter("data_type IS NOT NULL").selectExpr(
        "*", f"explode({_NAME_FEATURES_SQL}) AS (clue_kind, clue)"
    )
    votes = features.groupBy("clue_kind", "clue", "data_type").agg(
        F.sum("ports").alias("votes")
    )
    return votes.groupBy("clue_kind", "clue").agg(
        expr("min_by(data_type, struct(-votes, data_type)) AS predicted_type"),
        expr(f"max(votes) / (sum(votes) + {_CONFIDENCE_SMOOTHING}) AS confidence"),
    )


def predict_types(
    names: DataFrame, rules: DataFrame, default_type: str | None
) -> DataFrame:
    """Add ``predicted_type`` to each distinct row of ``names``.

    Uses the highest-confidence rule matching ``port_name``, or ``default_type`` if no rule matches.
    """
    features = names.selectExpr(
        "*", f"explode({_NAME_FEATURES_SQL}) AS (clue_kind, clue)"
    )
    best_prediction = expr(
        "min_by(predicted_type, struct(-coalesce(confidence, 0), predicted_type))"
    )
    return (
        features.join(rules, ["clue_kind", "clue"], "left")
        .groupBy(*names.columns)
        .agg(coalesce(best_prediction, lit(default_type)).alias("predicted_type"))
    )


def predict_held_out_types(ports: DataFrame, held_out: Column) -> DataFrame:
    """Train on the ``ports`` that are not ``held_out`` and predict a type for each held-out port name."""
    counts = materialize(
        ports.groupBy(held_out.alias("held_out"), "port_name", "data_type").agg(
            count("*").alias("ports")
        )
    )
    # Materializing the rules forces a fresh shuffle for the join, so partitions skewed by common features can be split.
    rules = materialize(learn_type_rules(counts.filter("NOT held_out")))
    type_counts = (
        counts.filter("NOT held_out AND data_type IS NOT NULL")
        .groupBy("data_type")
        .agg(F.sum("ports").alias("n"))
    )
    most_common_type = type_counts.selectExpr(
        "min_by(data_type, struct(-n, data_type))"
    ).first()[0]
    held_out_names = (
        counts.filter("held_out")
        .groupBy("port_name")
        .agg(F.sum("ports").alias("ports"))
    )
    return predict_types(held_out_names, rules, most_common_type)


def mapping_clusters(scanned_a: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign each current mapping to one of eight clusters based on its counts of :data:`STEP_TYPES`.

    Runs k-means on ``ln(1 + count)`` per type, over the distinct feature vectors weighted by mapping count.
    Clusters are initialized from a rule-based grouping by :data:`BRANCHING_TYPES`, which MLlib does not
    support, so the within-cluster sum of squares never exceeds that baseline. Iteration stops when the
    fraction of mappings that would be reassigned is at most ``tolerance``.
    """
    log_counts = ", ".join(
        f"log1p(size(filter(transformations, t -> t.type = '{name}')))"
        for name in STEP_TYPES
    )
    mappings = materialize(
        current_mappings(scanned_a, f"array({log_counts}) AS mix").select(
            *MAPPING_KEY, "mix"
        )
    )
    vectors = materialize(mappings.groupBy("mix").agg(count("*").alias("weight")))

    branching_bits = [
        f"if(mix[{STEP_TYPES.index(name)}] > 0, {2**bit}, 0)"
        for bit, name in enumerate(BRANCHING_TYPES)
    ]
    cluster = expr(" + ".join(branching_bits))
    centroids, _ = _compute_centroids(vectors, cluster, cluster)
    while centroids:
        nearest_cluster = _find_nearest_centroid(centroids)
        centroids, reassigned_fraction = _compute_centroids(
            vectors, nearest_cluster, cluster
        )
        if reassigned_fraction <= tolerance:
            break
        cluster = nearest_cluster
    return mappings.select(*MAPPING_KEY, cluster.alias("cluster_no"))


def _compute_centroids(
    vectors: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[dict[int, list[float]], float]:
    """Return the weighted centroid of each cluster and the fraction of mappings that changed cluster."""
    centroid_sql = ", ".join(
        f"sum(mix[{dim}] * weight) / sum(weight)" for dim in range(len(STEP_TYPES))
    )
    clusters = (
        vectors.select(
            "*", cluster.alias("cluster_no"), previous_cluster.alias("previous_no")
        )
        .groupBy("cluster_no")
        .agg(
            expr(f"array({centroid_sql}) AS mean"),
            expr("sum(weight) AS mappings"),
            expr("sum(if(cluster_no = previous_no, 0, weight)) AS moved"),
        )
        .collect()
    )
    total_mappings = sum(row.mappings for row in clusters)
    return {row.cluster_no: row.mean for row in clusters}, sum(
        row.moved / total_mappings for row in clusters
    )


def _find_nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    centroid_structs = ", ".join(
        f"struct({cluster_no} AS cluster_no, array({', '.join(f'{value!r}D' for value in centroid)}) AS mean)"
        for cluster_no, centroid in centroids.items()
    )
    squared_distance = "aggregate(zip_with(mix, c.mean, (x, m) -> (x - m) * (x - m)), 0D, (total, part) -> total + part)"
    return expr(
        f"array_min(transform(array({centroid_structs}), c -> struct({squared_distance}, c.cluster_no AS no))).no"
    )
