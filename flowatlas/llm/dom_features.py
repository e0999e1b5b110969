"""Compute numeric features for DOM nodes and decode node scores into a tree-consistent selection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowatlas.llm.dom import TEXT_TAG, DomForest

# Text under a tag or token that scores at or below this threshold does not count as prose.
_BOILERPLATE_THRESHOLD = -0.6
_LONGEST_HALF = 12


@dataclass(frozen=True)
class MarkupScores:
    """Scores for tags and for class, id and role tokens, ranging from boilerplate (-1) to main text (1)."""

    tags: dict[str, float]
    tokens: dict[str, float]

    @classmethod
    def learn(cls, nodes: NodeArrays) -> MarkupScores:
        labels = nodes.labels().tolist()
        tokens = ((token, labels[node]) for node, token in nodes.forest.tokens)
        return cls(
            _compute_markup_scores(zip(nodes.forest.tags, labels, strict=True)),
            _compute_markup_scores(tokens),
        )

    def of_token(self, token: str) -> float:
        """Score a token. An unseen compound of two known tokens, such as ``topnav``, gets the lower of their scores."""
        if token in self.tokens:
            return self.tokens[token]
        splits = ((token[:i], token[i:]) for i in range(2, _LONGEST_HALF))
        return min(
            (
                self.tokens[part]
                for pair in splits
                if self.tokens.keys() >= {*pair}
                for part in pair
            ),
            default=0,
        )


class NodeArrays:
    """Array representation of a batch of DOM trees. Traversals process one depth level of all pages at a time."""

    def __init__(self, pages: list[str]):
        self.forest = DomForest.parse(pages)
        self._tags, self._depths = np.array(self.forest.tags, object), np.array(
            self.forest.depths, int
        )
        self._numbers = np.arange(len(self._tags))
        self._parents = np.where(
            self._depths > 0, np.array(self.forest.parents, int), self._numbers
        )
        self._pages = np.cumsum(self._depths == 0) - 1
        depth_order = self._depths.argsort(kind="stable")
        self._roots, *self._levels = np.split(
            depth_order, np.bincount(self._depths).cumsum()[:-1]
        )

    def labels(self) -> np.ndarray:
        """Return a mask of the nodes whose subtree contains text labelled as main text."""
        return (
            self._totals(self._per_leaf([piece[4] for piece in self.forest.pieces])) > 0
        )

    def features(self, markup_scores: MarkupScores) -> np.ndarray:
        """Build a matrix of markup, text density, position and sibling/ancestor features, with one row per node."""
        parents = self._parents
        roots = self._roots[self._pages]
        is_leaf = self._tags == TEXT_TAG
        tag_scores = np.array(
            [markup_scores.tags.get(tag, 0) for tag in self.forest.tags], float
        )
        token_nodes = np.array([node for node, _ in self.forest.tokens], int)
        token_scores = np.array(
            [markup_scores.of_token(token) for _, token in self.forest.tokens], float
        )
        token_min, token_max = np.zeros((2, len(tag_scores)))
        np.minimum.at(token_min, token_nodes, token_scores)
        np.maximum.at(token_max, token_nodes, token_scores)
        path_tag_min = self._inherited(tag_scores, np.minimum)
        path_token_min = self._inherited(token_min, np.minimum)
        markup = [
            tag_scores,
            token_min,
            token_max,
            tag_scores[parents],
            path_tag_min,
            path_token_min,
            self._inherited(token_max, np.maximum),
        ]

        texts = pa.array(
            [piece[2].strip() for piece in self.forest.pieces], pa.large_string()
        )
        lengths = pc.utf8_length(texts).to_numpy()
        leaf_chars = self._per_leaf(lengths)
        leaf_link_chars = self._per_leaf(
            lengths * [piece[3] for piece in self.forest.pieces]
        )
        punct_counts = self._totals(
            self._per_leaf(
                sum(pc.count_substring(texts, mark).to_numpy() for mark in ".,。")
            )
        )
        n_chars = self._totals(leaf_chars)
        n_nodes = self._totals(np.ones(len(tag_scores)))
        n_leaves = self._totals(is_leaf)
        link_density = self._totals(leaf_link_chars) / (n_chars + 1)
        non_link_chars = self._totals(leaf_chars - leaf_link_chars)
        prose_chars = self._totals(
            (leaf_chars - leaf_link_chars)
            * (np.minimum(path_tag_min, path_token_min) > _BOILERPLATE_THRESHOLD)
        )
        non_link_share = non_link_chars / (non_link_chars[roots] + 1)
        prose_share = prose_chars / (prose_chars[roots] + 1)
        density = [
            is_leaf,
            n_chars,
            n_chars / n_nodes,
            n_chars / (n_leaves + 1),
            punct_counts / (n_chars + 1),
            link_density,
            non_link_share,
        ]
        prose_density = prose_chars / (non_link_chars + 1)
        density += [
            prose_share,
            prose_density,
            prose_density[roots],
            self._totals(self._tags == "p"),
        ]

        n_headings = self._totals(self._tags == "h1")
        is_article = (self._tags == "article") | (self._tags == "main")
        n_articles = self._totals(is_article)
        # A page's core is the deepest node with multiple text leaves that contains most of the page's prose.
        contains_core = (prose_share > 0.6) & (n_leaves > 1) | (self._depths == 0)
        core_depths = np.maximum.reduceat(self._depths * contains_core, self._roots)[
            self._pages
        ]
        core_distance = core_depths - self._inherited(
            self._depths * contains_core, np.maximum
        )
        heading_distance = self._depths - self._inherited(
            self._depths * (n_headings > 0), np.maximum
        )
        position = [
            self._depths,
            self._before(leaf_chars) / (n_chars[roots] + 1),
            core_distance,
            heading_distance,
            n_headings,
        ]
        position += [
            self._before(self._tags == "h1"),
            n_headings[roots],
            n_articles,
            n_articles[roots],
        ]
        position += [
            self._inherited(is_article, np.maximum),
            self._inherited(self._tags == "article", np.add),
        ]

        n_siblings = np.bincount(parents, self._depths > 0, len(tag_scores))[parents]
        signatures = list(
            zip(parents.tolist(), self.forest.tags, token_min.tolist(), strict=True)
        )
        n_similar = np.array(list(map(Counter(signatures).get, signatures)))
        context = [
            n_siblings,
            n_similar,
            n_chars / (n_chars[parents] + 1),
            (n_chars[parents] - n_chars) / np.maximum(n_siblings - 1, 1),
        ]
        # Comment threads and teaser lists repeat an item made of a few blocks, one of which is mostly link text.
        link_block_ratio = self._totals(
            leaf_link_chars > 0.2 * leaf_chars
        ) / np.maximum(n_leaves, 1)
        is_item = (
            (n_leaves > 1) & (n_leaves < 5) & (link_block_ratio > 0) & (n_headings == 0)
        )
        context += [
            link_block_ratio,
            self._totals(is_item) / (n_leaves + 1),
            self._inherited(n_similar * is_item, np.maximum),
        ]
        for ancestor in (parents, parents[parents]):
            context += [
                link_density[ancestor],
                prose_share[ancestor],
                non_link_share[ancestor],
                n_headings[ancestor],
            ]
            context += [link_block_ratio[ancestor]]
        return np.stack(
            [*markup, *density, *position, *context],
            axis=1,
            dtype=np.float32,
            casting="unsafe",
        )

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most probable keep mask in which no kept node has a dropped ancestor.

        A node's score is its own log odds plus the scores of its positive-scoring children.
        """
        scores = log_odds.astype(float)
        for level in reversed(self._levels):
            np.add.at(scores, self._parents[level], np.maximum(scores[level], 0))
        return self._inherited(scores, np.minimum) > 0

    def texts(self, keep_mask: np.ndarray) -> list[str]:
        """Return the selected text of each page, with one line per block and whitespace collapsed."""
        lines = [[] for _ in self._roots]
        is_kept = [*keep_mask.tolist(), True]
        page_indices = self._pages.tolist()
        for _, block in groupby(self.forest.pieces, key=lambda piece: piece[1]):
            pieces = list(block)
            if words := "".join(
                piece[2] for piece in pieces if is_kept[piece[0]]
            ).split():
                lines[page_indices[pieces[0][0]]].append(" ".join(words))
        return ["\n".join(page_lines) for page_lines in lines]

    def _per_leaf(self, weights: Iterable[float]) -> np.ndarray:
        leaves = np.array([piece[0] for piece in self.forest.pieces], int)
        return np.bincount(leaves + 1, weights, len(self._tags) + 1)[1:]

    def _totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        totals = values.astype(float)
        for level in reversed(self._levels):
            np.add.at(totals, self._parents[level], totals[level])
        return totals

    def _inherited(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Combine each node's value with the values of all its ancestors."""
        accumulated = values.astype(float)
        for level in self._levels:
            accumulated[level] = combine(
                accumulated[level], accumulated[self._parents[level]]
            )
        return accumulated

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Compute the exclusive prefix sum of ``values`` within each page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self._roots[self._pages]]


def _compute_markup_scores(occurrences: Iterable[tuple[str, bool]]) -> dict[str, float]:
    counts = Counter(occurrences)
    label_counts = {
        name: (counts[name, True], counts[name, False]) for name, _ in counts
    }
    return {
        name: (main - boilerplate) / (main + boilerplate + 2)
        for name, (main, boilerplate) in label_counts.items()
    }
