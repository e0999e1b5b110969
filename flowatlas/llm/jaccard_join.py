"""Cluster documents using an exact Jaccard similarity self-join on word shingles and connected components.

Document pairs are never materialized. Instead, shingle sets that might match are co-located in one task:

1. Prune sets that have too many globally unique shingles to match any other set. Counting a fixed fraction of
   the hash range is enough to rule out most documents; the rest remain candidates.
2. Deduplicate identical sets and sort each set's shingles by ascending frequency. Two matching sets must share
   one of their first few shingles, the *prefix* (prefix filtering).
3. Assign each prefix shingle an *owner*: of the sets with it in their prefix, the one with the highest fraction
   of shared shingles. Each set is replicated to the group of each of its owners. :mod:`flowatlas.llm.set_join`
   self-joins each group, considering only pairs whose first common shingle belongs to that group's owner.
4. Split groups that are too large for one task into chunks, and join the chunks pairwise.

Shingles are compared by 64-bit hash, so a collision matters only if it occurs within a single pair of documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from flowatlas.llm.batches import (
    Batches,
    RaggedArray,
    map_batches,
    chunk_by_bytes,
    rebatch_by_group,
)
from flowatlas.llm.documents import (
    DOCUMENT_KEY,
    apply_filter_decisions,
    select_with_keys,
)
from flowatlas.llm.hashing import build_shingle_sets, hash_whitespace_words
from flowatlas.llm.set_join import SetJoin
from flowatlas.operators.large_graphs import connected_components
from flowatlas.operators.sparse_joins import build_bloom_filter_condition
from flowatlas.storage import Workspace, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Approximate number of shingles per chunk. A task joins two chunks at a time.
CHUNK_SHINGLES = 1 << 19

# Each set counts as at least this many shingles, which bounds the number of sets per chunk.
_MIN_WEIGHT = 128


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each text is represented by its set of distinct
    ``shingle_words``-word shingles, or by a single shingle if it has fewer words. Two rows match if their Jaccard
    similarity is at least ``threshold``. Null or blank texts have an empty set and never match. Duplicate rows
    match each other, and ``component_id`` is null only if all ids in the component are null.

    ``count_links`` adds ``n_links``, the number of other rows that each row matches. This requires finding every
    matching pair, which can be quadratic in the size of a near-duplicate cluster. Otherwise, sets already known
    to be connected are not compared.
    """
    join = _JaccardJoin(
        shingle_words, Fraction(str(threshold)), count_links, chunk_shingles
    )
    rows, clusters = join.run(documents)
    columns = [
        "doc_id",
        "n_shingles",
        "if(first IS NULL, doc_id, first.doc_id) AS component_id",
    ]
    return rows.join(clusters, DOCUMENT_KEY, "left").selectExpr(
        *columns, *["coalesce(n_links, 0) AS n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id from each component found by :func:`cluster_near_duplicates`."""
    _, clusters = _JaccardJoin(
        shingle_words, Fraction(str(threshold)), False, CHUNK_SHINGLES
    ).run(documents)
    is_representative = "doc_key = first.doc_key AND text_key = first.text_key"
    return apply_filter_decisions(
        documents, clusters.selectExpr(*DOCUMENT_KEY, f"{is_representative} AS stays")
    )


@dataclass(frozen=True)
class _JaccardJoin:
    shingle_words: int
    threshold: Fraction
    count_links: bool
    chunk_shingles: int

    def run(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all rows with their shingle counts, and candidates with their component representative (``first``)."""
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        texts = select_with_keys(documents).selectExpr(
            "bigint(doc_id) AS doc_id", *DOCUMENT_KEY, "text"
        )
        with Workspace(documents.sparkSession) as workspace:
            rows, candidates = self._screen(workspace, texts)
            members, sets = self._distinct_sets(
                workspace,
                texts.filter(build_bloom_filter_condition(candidates, ["doc_key"])),
            )
            matches = self._link(workspace, self._rarest_first(workspace, sets))

            link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
            set_results = (
                members.select("set_id", "copies")
                .distinct()
                .join(link_counts, "set_id", "left")
            )
            set_results = set_results.join(
                _label_components(workspace, matches), "set_id", "left"
            ).selectExpr(
                "set_id",
                "coalesce(label, set_id) AS label",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
            # Join members to one materialized table: AQE could not split a skewed set_id in a chain of joins.
            labelled = workspace.store(
                members.drop("copies")
                .join(workspace.store(set_results), "set_id")
                .drop("set_id")
            )
            representatives = workspace.store(
                labelled.groupBy("label").agg(
                    F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
                )
            )
            return rows, materialize(
                labelled.join(representatives, "label").select(
                    *DOCUMENT_KEY, "first", "n_links"
                )
            )

    def _shingled(self, texts: DataFrame, share: float) -> DataFrame:
        schema = "doc_id long, doc_key long, text_key long, size long, digest binary, shingles array<long>"
        return map_batches(
            texts,
            partial(_shingle_batches, words=self.shingle_words, share=share),
            schema,
        )

    def _screen(
        self, workspace: Workspace, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return all rows with their shingle counts, and the keys of candidate documents that could not be pruned."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sampled = workspace.store(
            self._shingled(texts, share=min(0.02 + 1.3 * (1 - self.threshold), 1))
        )
        by_shingle = sampled.select(
            "doc_key", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            expr("count(*) AS uses"), expr("max(doc_key) AS doc_key")
        ).filter("uses = 1")
        pruning_rows = sampled.select("doc_key", "size").unionByName(
            unique_shingles.selectExpr("doc_key", "NULL AS size")
        )
        # Unique shingles are attributed by document id only, so an id with multiple rows cannot be pruned.
        is_candidate = f"count(size) > 1 OR count_if(size IS NULL) * {denominator} <= max(size) * {denominator - numerator}"
        candidates = workspace.store(
            pruning_rows.groupBy("doc_key")
            .agg(expr(f"{is_candidate} AS may_link"))
            .filter("may_link")
        )
        rows = materialize(
            sampled.selectExpr("doc_id", *DOCUMENT_KEY, "size AS n_shingles")
        )
        workspace.free(sampled)
        return rows, candidates

    def _distinct_sets(
        self, workspace: Workspace, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return each document with its ``set_id`` and that set's row count (``copies``), and the deduplicated sets."""
        shingled = workspace.store(self._shingled(texts, share=1).filter("size > 0"))
        sets = shingled.groupBy("digest", "size").agg(
            count("*").alias("copies"), first("shingles").alias("shingles")
        )
        sets = workspace.store(sets.withColumn("set_id", monotonically_increasing_id()))
        documents = shingled.select("doc_id", *DOCUMENT_KEY, "digest").distinct()
        members = workspace.store(
            documents.join(sets.select("digest", "set_id", "copies"), "digest").drop(
                "digest"
            )
        )
        workspace.free(shingled)
        return members, sets

    def _rarest_first(self, workspace: Workspace, sets: DataFrame) -> DataFrame:
        """Keep each set's shared shingles, sorted by ascending frequency, and drop sets with too few to match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        postings = sets.select("set_id", explode("shingles").alias("shingle"))
        shared_shingles = workspace.store(
            postings.groupBy("shingle").count().filter("count > 1")
        )
        sorted_sets = (
            postings.join(shared_shingles, "shingle")
            .repartition("set_id")
            .groupBy("set_id")
        )
        sorted_sets = sorted_sets.agg(
            expr("sort_array(collect_list(struct(count, shingle))).shingle AS shingles")
        )
        sorted_sets = sorted_sets.join(
            sets.select("set_id", "size", "copies"), "set_id"
        )
        sorted_sets = workspace.store(
            sorted_sets.filter(f"size(shingles) * {denominator}L >= size * {numerator}")
        )
        workspace.free(sets, shared_shingles)
        return sorted_sets

    def _link(self, workspace: Workspace, sets: DataFrame) -> DataFrame:
        """Run the similarity join, returning (``set_id``, ``root``) edges with partial ``links`` counts to be summed."""
        assignments = workspace.store(
            self._seats(workspace, sets).withColumn("label", col("set_id"))
        )
        chunk_counts = workspace.store(
            assignments.groupBy("owner").agg(self._chunks_needed())
        )
        oversized_groups = chunk_counts.filter("chunks > 1")
        if oversized_groups.isEmpty():
            return workspace.store(
                self._join_tiles(
                    assignments.selectExpr("*", "owner AS tile", "0 AS side"), sets
                )
            )
        if self.count_links:
            return workspace.store(
                self._join_tiles(self._tiles(workspace, assignments), sets)
            )

        # Most sets in an oversized group match its owner. Finding those matches per chunk first prunes most chunk pairs.
        chunk_expr = "explode(if(set_id = owner, sequence(0, chunks - 1), array(pmod(xxhash64(set_id), chunks)))) AS chunk"
        owner_tiles = (
            assignments.join(oversized_groups, "owner")
            .selectExpr("*", chunk_expr, "0 AS side")
            .withColumns(
                {
                    "tile": xxhash64("owner", "chunk"),
                    "owned": expr("sequence(0, prefix - 1)"),
                }
            )
        )
        initial_matches = workspace.store(self._join_tiles(owner_tiles, sets))
        labelled = assignments.drop("label").join(
            _label_components(workspace, initial_matches), "set_id", "left"
        )
        assignments = workspace.store(
            labelled.withColumn("label", coalesce("label", "set_id"))
        )
        return initial_matches.union(
            workspace.store(self._join_tiles(self._tiles(workspace, assignments), sets))
        )

    def _seats(self, workspace: Workspace, sets: DataFrame) -> DataFrame:
        """Assign sets to ``owner`` groups, with ``owned`` listing the positions of that owner's prefix shingles.

        ``max_partner`` is an upper bound on the size of any set that can match through those shingles.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_expr = f"int(size(shingles) - (size * {numerator} + {denominator - 1}) div {denominator} + 1) AS prefix"
        postings = sets.selectExpr(
            "*", prefix_expr, "size(shingles) AS shared"
        ).selectExpr(
            "set_id",
            "size",
            "prefix",
            "shared",
            "posexplode(slice(shingles, 1, prefix)) AS (place, shingle)",
        )
        owner_expr = expr("min_by(set_id, struct(-shared / size, set_id)) AS owner")
        owners = workspace.store(
            postings.groupBy("shingle")
            .agg(owner_expr, expr("count(*) AS uses"))
            .filter("uses > 1")
        )
        assignments = postings.join(owners, "shingle").repartition("set_id")
        return assignments.groupBy("set_id", "owner", "size", "prefix", "shared").agg(
            expr("collect_list(place) AS owned"),
            expr(
                f"(shared - min(place)) * {numerator + denominator}L div {numerator} - size AS max_partner"
            ),
        )

    def _chunks_needed(self) -> Column:
        return expr(
            f"ceil(sum(greatest(shared, {_MIN_WEIGHT})) / {self.chunk_shingles}) AS chunks"
        )

    def _tiles(self, workspace: Workspace, assignments: DataFrame) -> DataFrame:
        """Replicate each assignment to every ``tile`` (chunk pair) that includes its chunk.

        ``side`` is 0 for a chunk's self-join, and 1 or 2 for a join between two chunks. A component larger than
        one chunk gets dedicated chunks, identified by ``party``, which need not be joined with each other. Chunk
        pairs ruled out by the size and positional filters are also skipped.
        """
        large_components = (
            assignments.groupBy("owner", "label")
            .agg(self._chunks_needed())
            .filter("chunks > 1")
        )
        large_components = workspace.store(
            large_components.selectExpr("owner", "label", "label AS party")
        )
        assignments = assignments.join(
            large_components, ["owner", "label"], "left"
        ).fillna({"party": -1})
        chunk_counts = workspace.store(
            assignments.groupBy("owner", "party").agg(self._chunks_needed())
        )
        chunk_expr = expr("xxhash64(party, pmod(xxhash64(set_id), chunks))")
        assignments = workspace.store(
            assignments.join(chunk_counts, ["owner", "party"]).withColumn(
                "chunk", chunk_expr
            )
        )

        bounds = expr("min(size) AS size"), expr("max(max_partner) AS max_partner")
        chunks = workspace.store(
            assignments.groupBy("owner", "party", "chunk").agg(*bounds)
        )
        chunk_pairs = (
            chunks.alias("a")
            .join(chunks.alias("b"), "owner")
            .filter("""a.chunk <= b.chunk AND (a.party != b.party OR a.party = -1)
               AND a.size <= b.max_partner AND b.size <= a.max_partner""")
        )
        sides_expr = """stack(2, a.chunk, if(a.chunk = b.chunk, 0, 1),
                            b.chunk, if(a.chunk = b.chunk, NULL, 2)) AS (chunk, side)"""
        chunk_tiles = chunk_pairs.selectExpr(
            "owner", "xxhash64(owner, a.chunk, b.chunk) AS tile", sides_expr
        ).dropna()
        return assignments.join(workspace.store(chunk_tiles), ["owner", "chunk"])

    def _join_tiles(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        assigned_sets = assignments.select(
            "tile", "side", "set_id", "label", "owned"
        ).join(sets, "set_id")
        tiles = assigned_sets.repartition("tile").sortWithinPartitions(
            "tile", "size", "set_id"
        )
        join_fn = partial(
            _join_tile_batches, threshold=self.threshold, count_links=self.count_links
        )
        return map_batches(tiles, join_fn, "set_id long, root long, links long")


def _label_components(workspace: Workspace, matches: DataFrame) -> DataFrame:
    """Return the connected component ``label`` of each ``set_id``, excluding singleton components."""
    edges = workspace.store(
        matches.filter("set_id != root")
        .selectExpr("set_id AS src", "root AS dst")
        .distinct()
    )
    return connected_components(edges).selectExpr(
        "node AS set_id", "component AS label"
    )


def _shingle_batches(batches: Batches, words: int, share: float) -> Batches:
    """Yield each set's ``size``, its 128-bit ``digest`` and its ``shingles`` in the lowest ``share`` of the hash range."""
    max_hash = np.uint64(int(share * 2**64) - 1)
    for batch in batches:
        for rows in chunk_by_bytes(batch["text"]):
            sets = build_shingle_sets(hash_whitespace_words(batch["text"][rows]), words)
            sample_indices = np.flatnonzero(sets.values <= max_hash)
            columns = {name: batch[name][rows] for name in ("doc_id", *DOCUMENT_KEY)}
            columns["size"] = sets.lengths
            columns["digest"] = pa.array(
                [xxhash.xxh3_128_digest(sets[i]) for i in range(len(sets))]
            )
            columns["shingles"] = RaggedArray(
                sets.values[sample_indices],
                np.searchsorted(sample_indices, sets.offsets),
            ).to_arrow()
            yield pa.record_batch(columns)


def _join_tile_batches(
    batches: Batches, threshold: Fraction, count_links: bool
) -> Batches:
    for batch, offsets in rebatch_by_group(batches, "tile"):
        results = [
            _join_tile(batch[start:end], threshold, count_links)
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        roots, link_counts = map(np.concatenate, zip(*results, strict=True))
        matches = pa.record_batch(
            {"set_id": batch["set_id"], "root": roots, "links": link_counts}
        )
        yield matches.filter((link_counts > 0) | (roots != batch["label"].to_numpy()))


def _join_tile(
    tile: pa.RecordBatch, threshold: Fraction, count_links: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Join the sets in one tile, returning each set's component root and the number of matching rows found."""
    shingles = RaggedArray.of_lists(tile["shingles"])
    owned_positions = RaggedArray.of_lists(tile["owned"])
    sides = tile["side"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = tile["label"].to_numpy().copy()
    is_owned = np.zeros(len(shingles.values), bool)
    is_owned[shingles.offsets[owned_positions.owners()] + owned_positions.values] = True

    def should_compare(
        set_index: int, candidates: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        is_joinable_side = sides[candidates] != (sides[set_index] or -1)
        return (
            is_owned[positions]
            & is_joinable_side
            & (count_links or roots[candidates] != roots[set_index])
        )

    link_counts = np.zeros(len(tile), np.int64)
    for set_index, match_indices in SetJoin(
        shingles, tile["size"].to_numpy(), threshold
    ).links(should_compare):
        link_counts[set_index] += copies[match_indices].sum()
        link_counts[match_indices] += copies[set_index]
        for other_root in set(roots[match_indices].tolist()):
            roots[roots == other_root] = roots[set_index]
    return roots, link_counts
