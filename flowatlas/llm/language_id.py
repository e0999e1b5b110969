"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowatlas.llm.batches import (
    Batches,
    RaggedArray,
    broadcast,
    map_batches,
    map_texts,
    chunk_by_bytes,
)
from flowatlas.llm.documents import valid_utf8_text
from flowatlas.llm.hashing import GOLDEN_RATIO

UNDETERMINED = "und"

LONGEST_NGRAM = 4
FEATURE_BITS = 17
# Together with the feature count, this caps the collected and broadcast model at 128 MiB.
MAX_LANGUAGES = 256

_SPACE = ord(" ")
_BLOCK_CHARACTERS = 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with sorted ``languages``, log ``priors`` and a feature-by-language log probability matrix."""

    languages: list[str]
    priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language of each text and its posterior probability."""
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = self._log_joint(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best_indices[has_letter] = log_joint.argmax(axis=1)[has_letter]
            scores = has_letter / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def _log_joint(self, texts: pa.Array) -> np.ndarray:
        """Compute the joint log probability of each text and language.

        The sparse n-gram matrix is multiplied with the model by summing the model rows that the n-grams index.
        """
        code_points = _normalize_code_points(texts)
        log_joint = np.tile(self.priors, (len(texts), 1))
        for start, features in _iter_feature_blocks(code_points.values):
            log_probs = sum(
                self.log_probabilities.take(feature_ids, axis=0)
                for feature_ids in features
            )
            first, last = code_points.owner_at(
                np.array([start, start + len(log_probs) - 1])
            )
            offsets = np.maximum(code_points.offsets[first : last + 1] - start, 0)
            log_joint[first : last + 1] += np.add.reduceat(
                log_probs, offsets, dtype=np.float64
            )
        return log_joint


def train(labelled: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on the n-gram counts of every ``text`` with a non-null ``lang``.

    Each task pre-aggregates its counts before the shuffle. Rows are not deduplicated. If no row is labelled,
    the model has no languages.
    """
    examples = labelled.select(
        col("lang").cast("string").alias("lang"), valid_utf8_text().alias("text")
    )
    examples = examples.filter("lang IS NOT NULL")
    doc_counts = dict(
        examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    languages = sorted(doc_counts)

    partial_counts = map_batches(
        examples, partial(_count_ngrams, languages=languages), "cell int, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), 1 << FEATURE_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    # Ignore features never seen in training, as they would only favour languages with little training text.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.T.shape, np.float32)
    log_probabilities[seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(languages, np.log(priors), log_probabilities)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior ``score`` for each row, using only the row's full text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically. Duplicate rows and null ids are scored like any other row.
    """
    broadcast_model = broadcast(documents.sparkSession, model)
    return_type = "struct<lang_pred: string, score: double>"
    prediction = map_texts(
        valid_utf8_text(),
        lambda texts: broadcast_model.value.predict(texts),
        return_type,
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _count_ngrams(batches: Batches, languages: list[str]) -> Batches:
    counts = np.zeros((len(languages), 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            language_counts = counts[languages.index(language.as_py())]
            for chunk in chunk_by_bytes(texts):
                for _, features in _iter_feature_blocks(
                    _normalize_code_points(texts[chunk]).values
                ):
                    language_counts += np.bincount(
                        features.ravel(), minlength=len(language_counts)
                    )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": flat_indices.astype(np.int32), "count": counts.flat[flat_indices]}
    )


def _normalize_code_points(texts: pa.Array) -> RaggedArray:
    """Convert texts to lowercase code points, collapsing the characters between words to a single space.

    Each text is right-padded with spaces so that n-grams do not cross text boundaries.
    """
    lowered = [text + " " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    is_word_char = np.bincount(code_points) > 0
    is_word_char[is_word_char] = [
        unicodedata.category(chr(code))[0] in "LM"
        for code in np.flatnonzero(is_word_char)
    ]
    word_mask = is_word_char.take(code_points)
    keep_indices = np.flatnonzero(word_mask | np.roll(word_mask, 1))
    ends = np.searchsorted(keep_indices, np.cumsum([len(text) for text in lowered]))
    padding = LONGEST_NGRAM - 2
    values = np.insert(
        np.where(word_mask, code_points, _SPACE).take(keep_indices),
        np.repeat(ends, padding),
        _SPACE,
    )
    return RaggedArray.of_lengths(values, np.diff(ends, prepend=0) + padding)


def _iter_feature_blocks(code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start, features)`` per block. Row ``n`` holds the hashed ``(n + 1)``-gram ending at each position."""
    lookback = LONGEST_NGRAM - 1
    padded = np.concatenate([np.full(lookback, _SPACE), code_points]).view(np.uint64)
    for start in range(0, len(code_points), _BLOCK_CHARACTERS):
        block = padded[start : start + _BLOCK_CHARACTERS + lookback]
        hashes = np.zeros(len(block) - lookback, np.uint64)
        features = np.empty((LONGEST_NGRAM, len(hashes)), np.uint64)
        for lag in range(LONGEST_NGRAM):
            hashes += block[lookback - lag : len(block) - lag]
            hashes *= GOLDEN_RATIO
            np.right_shift(hashes, 64 - FEATURE_BITS, out=features[lag])
        yield start, features.view(np.int64)
