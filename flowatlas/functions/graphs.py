"""Traversals of a directed graph stored in a single row, such as the dataflow of one mapping.

Nodes are non-null strings and edges are structs of ``src`` and ``dst``. Each row is traversed
independently, so any number of graphs takes a single pass, with no shuffle or iterative Spark jobs. For
graphs that span many rows, see :mod:`flowatlas.operators.large_graphs`.
"""

from __future__ import annotations

from flowatlas.functions.arrays import (
    flat_map,
    index_by,
    iterate,
    key_count,
    let,
    lookup,
    lookup_all,
)


def edge(src: str, dst: str) -> str:
    """Build an edge struct from node ``src`` to node ``dst``."""
    return f"struct({src} AS src, {dst} AS dst)"


def induced_edges(edges: str, nodes: str) -> str:
    """Return the distinct edges with both endpoints in ``nodes``."""
    edge_filter = "link -> array_contains(allowed, link.src) AND array_contains(allowed, link.dst)"
    return let("allowed", nodes, f"filter(array_distinct({edges}), {edge_filter})")


def successors(edges: str) -> str:
    """Build an adjacency index from each node with outgoing edges to its direct successors."""
    return index_by(edges, "src", value="dst")


def predecessors(edges: str) -> str:
    """Build an adjacency index from each node with incoming edges to its direct predecessors."""
    return index_by(edges, "dst", value="src")


def bfs_layers(adjacency: str, sources: str, max_hops: int | None = None) -> str:
    """Run a breadth-first search, returning an array whose nth item holds the nodes n hops from the nearest source.

    ``adjacency`` names an index from :func:`successors`, or from :func:`predecessors` to search backwards.
    """
    # A shortest path never revisits a node, so the number of nodes with neighbours bounds its length.
    max_depth = (
        key_count(adjacency)
        if max_hops is None
        else f"least({key_count(adjacency)}, {max_hops:d})"
    )
    frontier = "element_at(state, -1)"
    return iterate(
        start=f"array(array_distinct(coalesce({sources}, array())))",
        step=f"concat(state, array(array_except({lookup_all(adjacency, frontier)}, flatten(state))))",
        until=f"size({frontier}) = 0",
        limit=max_depth,
    )


def shortest_distances(
    adjacency: str, sources: str, max_hops: int | None = None
) -> str:
    """Return the result of :func:`bfs_layers` as a map from each reached node to its hop count."""
    return _layers_to_distances(bfs_layers(adjacency, sources, max_hops))


def prune_to_shortest_paths(targets: str, layers: str, pred_index: str) -> str:
    """Prune BFS ``layers`` to the nodes that precede one of ``targets`` on a shortest path.

    Paths are never enumerated, as there may be exponentially many. The layers are traversed in reverse, keeping
    a node if the predecessor index ``pred_index`` links it to a target or a retained node in the next layer.
    """
    backward_step = let(
        "kept",
        f"array_intersect({lookup_all(pred_index, 'state.ends')}, layer)",
        f"""struct(array_union(kept, array_intersect(layer, {targets})) AS ends,
                   concat(array(kept), state.layers) AS layers)""",
    )
    initial_state = "CAST(struct(array(), array()) AS struct<ends: array<string>, layers: array<array<string>>>)"
    return f"aggregate(reverse({layers}), {initial_state}, (state, layer) -> {backward_step}).layers"


def longest_distances(nodes: str, succ_index: str, pred_index: str) -> str:
    """Map each of ``nodes`` to the edge count of the longest path ending there, by topological sort (Kahn, 1962).

    ``succ_index`` and ``pred_index`` name the successor and predecessor indexes. A node enters the next layer
    once all its predecessors have been visited, so nodes on or downstream of a cycle are omitted.
    """
    frontier = "element_at(state, -1)"
    unvisited_preds = (
        f"array_except({lookup_all(pred_index, 'candidates')}, flatten(state))"
    )
    ready = f"array_except(candidates, {lookup_all(succ_index, unvisited_preds)})"
    layers = iterate(
        start=f"array(filter({nodes}, node -> {lookup(pred_index, 'node')} IS NULL))",
        step=let(
            "candidates",
            f"array_distinct({lookup_all(succ_index, frontier)})",
            f"concat(state, array({ready}))",
        ),
        until=f"size({frontier}) = 0",
        limit=f"size({nodes})",
    )
    return _layers_to_distances(layers)


def find_cycle_nodes(candidates: str, succ_index: str, pred_index: str) -> str:
    """Return the nodes of all cycles that pass through any of ``candidates``.

    Nodes reachable from a candidate in both directions form its strongly connected component and are added together.
    """
    forward, backward = (
        f"flatten({bfs_layers(index, lookup(index, 'suspect'))})"
        for index in (succ_index, pred_index)
    )
    return f"""aggregate({candidates}, CAST(array() AS array<string>), (found, suspect) ->
        if(array_contains(found, suspect), found, concat(found, array_intersect({forward}, {backward}))))"""


def _layers_to_distances(layers: str) -> str:
    return f"map_from_entries({flat_map(layers, '(layer, n) -> transform(layer, node -> struct(node, n))')})"
