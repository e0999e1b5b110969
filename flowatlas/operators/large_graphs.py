"""Distributed algorithms for graphs that span the whole collection, such as table-level lineage.

Edges are distinct (``src``, ``dst``) rows. They are scanned repeatedly, so pass a materialized table. Each iteration
is checkpointed to shared storage and deleted once superseded. Neighbours are never collected into a single row,
and joins use plain shuffles on both sides so that adaptive query execution can split the skewed partitions of
high-degree nodes.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from flowatlas.storage import Workspace, materialize

# The 64-bit word columns that make up one bitset block, with one bit per node.
_BITSET_WORD_COLUMNS = [f"word_{index}" for index in range(16)]
_NODES_PER_BLOCK = 64 * len(_BITSET_WORD_COLUMNS)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its weakly connected ``component`` (named by its minimum node) and component ``size``.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each node is labelled with the
    lowest-hash node within two hops, and nodes with the same label are merged. Each iteration shrinks
    the graph by a constant factor, regardless of its topology.
    """
    with Workspace(edges.sparkSession) as workspace:
        label_maps = []
        for iteration in itertools.count():
            adjacency = edges.selectExpr(
                "stack(2, src, dst, dst, src) AS (node, neighbour)"
            )
            node_rank, neighbour_rank = (
                f"struct(xxhash64({iteration}, {column}) AS rank, {column} AS name)"
                for column in adjacency.columns
            )
            one_hop_min = workspace.store(
                adjacency.groupBy("node").agg(
                    expr(f"min(least({node_rank}, {neighbour_rank})) AS first")
                )
            )
            messages = adjacency.join(one_hop_min, "node").selectExpr(
                "neighbour AS node", "first"
            )
            label_map = workspace.store(
                messages.groupBy("node").agg(expr("min(first).name AS label"))
            )
            label_maps.append(label_map)
            previous_edges, edges = edges, workspace.store(
                _relabel_edges(edges, label_map, "label")
                .filter("src != dst")
                .distinct()
            )
            workspace.free(one_hop_min, previous_edges)
            if edges.isEmpty():
                break

        # Resolve final labels backwards from the last (smallest) iteration. Fully contracted components have no later label.
        labels = label_maps.pop()
        for label_map in reversed(label_maps):
            final_labels = labels.selectExpr("node AS label", "label AS final_label")
            labels = label_map.join(final_labels, "label", "left").selectExpr(
                "node", "coalesce(final_label, label) AS label"
            )
        labels = materialize(labels)
    components = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
    )
    return labels.join(components, "label").drop("label")


def reach_summary(edges: DataFrame) -> DataFrame:
    """Compute exact reachability statistics for each ``node``.

    ``direct`` and ``downstream`` count its successors and descendants, excluding the node itself. ``max_hops`` is
    the largest shortest-path distance to a descendant, and ``on_cycle`` is true if the node can reach itself.

    Reachable sets are stored as bitsets with one row per block, so each node pair costs a bit instead of a row.
    Iteration ``n`` propagates the blocks updated in the previous iteration backwards along the edges, so each
    node gains exactly the nodes at distance ``n``.
    """
    with Workspace(edges.sparkSession) as workspace:
        # Assign adjacent ids to a node's successors so that they share bitset blocks.
        endpoints = edges.selectExpr("stack(2, src, NULL, dst, src) AS (node, feeder)")
        sorted_nodes = workspace.store(
            endpoints.groupBy("node").agg(F.min("feeder").alias("feeder"))
        ).orderBy("feeder", "node")
        nodes = workspace.store(
            sorted_nodes.select("node", monotonically_increasing_id().alias("id"))
        )
        edges = workspace.store(
            _relabel_edges(edges, with_shuffle_join_hint(nodes), "id")
        )

        initial_words = [
            f"{_node_bitmask_sql('id', index)} AS {word}"
            for index, word in enumerate(_BITSET_WORD_COLUMNS)
        ]
        reachable = nodes.selectExpr(
            "id",
            f"id div {_NODES_PER_BLOCK} AS block",
            *initial_words,
            "1 AS size",
            "0 AS hops",
        )
        for hops in itertools.count():
            frontier = reachable.filter(f"hops = {hops}").withColumnRenamed("id", "dst")
            if frontier.isEmpty():
                break
            frontier_edges = edges.join(with_shuffle_join_hint(frontier), "dst")
            messages = frontier_edges.selectExpr(
                "src AS id", "block", *_BITSET_WORD_COLUMNS, "0 AS size", "0 AS hops"
            )
            previous_reachable, reachable = reachable, workspace.store(
                _merge_bitset_blocks(reachable.unionByName(messages), hops + 1)
            )
            workspace.free(previous_reachable)

        # A node is on a cycle if it is reachable from one of its successors.
        successors = edges.selectExpr(
            "src", "dst AS id", f"src div {_NODES_PER_BLOCK} AS block"
        )
        reaches_src = " OR ".join(
            f"{word} & {_node_bitmask_sql('src', index)} != 0"
            for index, word in enumerate(_BITSET_WORD_COLUMNS)
        )
        edge_flags = successors.join(
            with_shuffle_join_hint(reachable), ["id", "block"], "left"
        ).selectExpr(
            "src AS id", "src != id AS is_direct", f"{reaches_src} AS leads_back"
        )
        totals = (
            reachable.select("id", "size", "hops")
            .unionByName(edge_flags, allowMissingColumns=True)
            .groupBy("id")
        )
        totals = totals.agg(
            expr("count_if(is_direct) AS direct"),
            expr("sum(size) - 1 AS downstream"),
            expr("max(hops) AS max_hops"),
            expr("count_if(leads_back) > 0 AS on_cycle"),
        )
        return materialize(nodes.join(with_shuffle_join_hint(totals), "id").drop("id"))


def distances_from_origins(edges: DataFrame) -> DataFrame:
    """Return the shortest distance in ``hops`` from each ``origin`` (in-degree zero) to each ``node`` it reaches."""
    origins = _get_node_degree_flags(edges).filter("NOT is_entered")
    with Workspace(edges.sparkSession) as workspace:
        initial_values = origins.selectExpr("node", "node AS origin", "0 AS value")
        distances = _propagate_min_values(
            workspace, edges.withColumn("cost", lit(1)), initial_values, "origin"
        )
        return materialize(
            distances.filter("value > 0").selectExpr("node", "origin", "value AS hops")
        )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected ``component`` of each ``node`` on a cycle. Other nodes may also be included.

    Each node is labelled with its minimum ancestor and minimum descendant in hash order. If the two labels match,
    they identify its component. A cycle cannot span nodes with different label pairs, so only edges between
    unresolved nodes with the same pair are kept for the next iteration.
    """
    with Workspace(edges.sparkSession) as workspace:
        resolved = []
        while not (resolved and edges.isEmpty()):
            internal_nodes = (
                _get_node_degree_flags(edges)
                .filter("is_entered AND is_left")
                .select("node")
            )
            sorted_nodes = internal_nodes.sortWithinPartitions(
                xxhash64(lit(len(resolved)), "node")
            )
            nodes = workspace.store(
                sorted_nodes.withColumn("id", monotonically_increasing_id())
            )
            indexed_edges = workspace.store(
                _relabel_edges(edges, with_shuffle_join_hint(nodes), "id")
            )

            # Propagate in both directions at once by adding a reversed copy of the graph with negative ids.
            combined_edges = indexed_edges.selectExpr(
                "stack(2, src, dst, ~dst, ~src) AS (src, dst)", "0 AS cost"
            )
            min_labels = _propagate_min_values(
                workspace,
                combined_edges,
                nodes.selectExpr("explode(array(id, ~id)) AS node", "id AS value"),
            )
            label_pair = expr(
                "array(max(if(node < 0, value, NULL)), max(if(node < 0, NULL, value))) AS pair"
            )
            pairs_by_id = min_labels.groupBy(expr("greatest(node, ~node) AS id")).agg(
                label_pair
            )
            label_pairs = workspace.store(
                nodes.join(with_shuffle_join_hint(pairs_by_id), "id")
            )
            resolved.append(
                label_pairs.filter("pair[0] = pair[1]").selectExpr(
                    "node", f"array({len(resolved)}, pair[0]) AS label"
                )
            )

            unresolved = with_shuffle_join_hint(
                label_pairs.filter("pair[0] != pair[1]")
            )
            outgoing_edges = edges.join(
                unresolved.selectExpr("node AS src", "pair"), "src"
            )
            same_pair_edges = outgoing_edges.join(
                unresolved.selectExpr("node AS dst", "pair"), ["dst", "pair"]
            )
            previous_edges, edges = edges, workspace.store(
                same_pair_edges.select("src", "dst")
            )
            workspace.free(nodes, indexed_edges, min_labels, previous_edges)

        labels = reduce(DataFrame.union, resolved)
        components = workspace.store(
            labels.groupBy("label").agg(F.min("node").alias("component"))
        )
        return materialize(
            labels.join(with_shuffle_join_hint(components), "label").drop("label")
        )


def compute_topological_levels(edges: DataFrame, tasks: DataFrame) -> DataFrame:
    """Assign a topological level (``wave``) to each ``node`` in ``tasks``.

    Dependencies may pass through non-task nodes. Tasks in the same strongly connected component form a group of
    ``group_size`` tasks. A group's ``wave`` is the maximum number of groups on any path ending at that group.
    """
    with Workspace(edges.sparkSession) as workspace:
        endpoints = edges.selectExpr(
            "explode(array(src, dst)) AS node", "false AS is_task"
        )
        nodes = (
            tasks.selectExpr("node", "true AS is_task").union(endpoints).groupBy("node")
        )
        nodes = nodes.agg(bool_or("is_task").alias("is_task")).join(
            with_shuffle_join_hint(strongly_connected_components(edges)), "node", "left"
        )
        nodes = workspace.store(
            nodes.withColumn("component", coalesce("component", "node"))
        )
        group_sizes = workspace.store(
            nodes.groupBy("component").agg(count_if("is_task").alias("group_size"))
        )

        # Give each task group a cost of -1 so that a shortest-path search finds the longest path.
        costs = group_sizes.selectExpr(
            "component AS dst", "-int(group_size > 0) AS cost"
        )
        component_edges = (
            _relabel_edges(edges, with_shuffle_join_hint(nodes), "component")
            .filter("src != dst")
            .distinct()
        )
        weighted_edges = workspace.store(
            component_edges.join(with_shuffle_join_hint(costs), "dst")
        )
        path_costs = with_shuffle_join_hint(
            _propagate_min_values(
                workspace, weighted_edges, costs.toDF("node", "value")
            )
        )
        task_levels = nodes.filter("is_task").join(
            path_costs.selectExpr("node AS component", "-value AS wave"), "component"
        )
        return materialize(
            task_levels.join(with_shuffle_join_hint(group_sizes), "component").select(
                "node", "wave", "group_size"
            )
        )


def with_shuffle_join_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df`` so that neither side of the join is broadcast.

    Materialized graphs compress so well that Spark underestimates their size and would broadcast them every iteration.
    """
    return df.hint("merge")


def _get_node_degree_flags(edges: DataFrame) -> DataFrame:
    """Flag whether each ``node`` has incoming edges (``is_entered``) and outgoing edges (``is_left``)."""
    endpoints = edges.selectExpr(
        "stack(2, src, false, dst, true) AS (node, enters)"
    ).groupBy("node")
    return endpoints.agg(
        expr("bool_or(enters) AS is_entered"), expr("bool_or(NOT enters) AS is_left")
    )


def _relabel_edges(edges: DataFrame, nodes: DataFrame, label_col: str) -> DataFrame:
    """Replace each edge endpoint with its ``label_col`` value from ``nodes``, dropping edges with an unmatched endpoint."""
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(nodes.selectExpr(f"node AS {endpoint}", label_col), endpoint)
            .drop(endpoint)
            .withColumnRenamed(label_col, endpoint)
        )
    return edges


def _propagate_min_values(
    workspace: Workspace, edges: DataFrame, initial_values: DataFrame, *keys: str
) -> DataFrame:
    """Propagate ``initial_values``, adding each edge's ``cost``, and return the minimum ``value`` per ``node`` and ``keys``."""
    values = workspace.store(initial_values.withColumn("is_new", lit(True)))
    while not (frontier := values.filter("is_new")).isEmpty():
        frontier_edges = edges.join(
            with_shuffle_join_hint(frontier.withColumnRenamed("node", "src")), "src"
        )
        messages = frontier_edges.selectExpr(
            "dst AS node", *keys, "value + cost AS value", "NULL AS former"
        )
        min_values = (
            values.selectExpr("node", *keys, "value", "value AS former")
            .union(messages)
            .groupBy("node", *keys)
        )
        min_values = min_values.agg(
            expr("min(value) AS value"),
            expr("NOT min(value) <=> min(former) AS is_new"),
        )
        previous_values = values
        values = workspace.store(min_values)
        workspace.free(previous_values)
    return values


def _node_bitmask_sql(node_id: str, word_index: int) -> str:
    """Build SQL for a node's bitmask in the given word of its block, or 0 if its bit is in another word."""
    return f"if({node_id} % {_NODES_PER_BLOCK} div 64 = {word_index}, shiftleft(1L, int({node_id} % 64)), 0)"


def _merge_bitset_blocks(blocks: DataFrame, hops: int) -> DataFrame:
    """Merge bitsets per node and block with bitwise OR, updating ``hops`` where the bit count (``size``) increased."""
    merged = blocks.groupBy("id", "block").agg(
        *(bit_or(word).alias(word) for word in _BITSET_WORD_COLUMNS),
        F.max("size").alias("former"),
        F.max("hops").alias("hops"),
    )
    with_size = merged.withColumn("size", sum(map(bit_count, _BITSET_WORD_COLUMNS)))
    return with_size.withColumn("hops", expr(f"if(size > former, {hops}, hops)")).drop(
        "former"
    )
