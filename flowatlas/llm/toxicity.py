"""Score document toxicity using ordinal regression on words and word stems."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    sqrt,
    xxhash64,
)

from flowatlas.llm import ordinal_regression
from flowatlas.llm.batches import RaggedArray, broadcast, map_texts
from flowatlas.llm.documents import valid_utf8_text
from flowatlas.llm.hashing import hash_words_and_stems, sorted_distinct
from flowatlas.llm.ordinal_regression import SparseMatrix
from flowatlas.storage import staged

# Limits on labelled documents and vocabulary size, which bound the training data collected to the driver.
MAX_EXAMPLES = 20_000
MAX_TERMS = 2048
PENALTY = 0.1
# Minimum z-score for a term's association with higher grades. With so many terms, lower scores occur by chance.
MIN_EVIDENCE = 4.0

# Insults are often inflected or compounded, so word prefixes of these byte lengths also count as terms.
STEM_BYTES = (4, 6)

_SHORT_TEXT_WORDS = 400


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: sorted hashes of ``terms``, their ``weights``, and ``thresholds`` between ascending ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        exceedance_probs = ordinal_regression.exceedance_probabilities(
            _extract_features(texts, self.terms).dot(self.weights), self.thresholds
        )
        expected_severity = self.grades[0] + exceedance_probs @ np.diff(self.grades)
        median_index = (exceedance_probs > 0.5).sum(axis=1)
        columns = [expected_severity, self.grades[median_index], median_index > 0]
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), ["expected_severity", "grade", "toxic"]
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    penalty: float = PENALTY,
) -> SeverityModel:
    """Fit a model to ``labels``, which map ``doc_id`` to an integer ``grade``; the lowest grade means non-toxic.

    Labels containing nulls are ignored, and the highest grade per id is used. At most ``max_examples`` ids are
    sampled by hash, and texts are deduplicated. If the sample has fewer than two grades, the model classifies no
    text as toxic. Weights are non-negative, so benign words cannot offset abusive ones.
    """
    valid_labels = labels.select(
        "doc_id", col("grade").cast("int").alias("grade")
    ).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(expr("max(grade) AS grade"))
    sample = max_grades.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = documents.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "grade").agg(expr("min(text) AS text"))
    with staged(
        deduplicated.groupBy("text").agg(expr("max(grade) AS grade"))
    ) as examples:
        grade_counts = dict(examples.groupBy("grade").count().collect())
        grades = np.array(sorted(grade_counts) or [0], np.int32)
        if len(grades) < 2:
            return SeverityModel(
                np.empty(0, np.uint64), np.empty(0), np.empty(0), grades
            )
        terms = _select_significant_terms(examples, grade_counts, max_terms)
        features, labelled_grades = _collect_features(examples, terms)
    weights, thresholds = ordinal_regression.fit(
        features, np.searchsorted(grades, labelled_grades), penalty
    )
    return SeverityModel(terms[weights > 0], weights[weights > 0], thresholds, grades)


def score(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``expected_severity``, median ``grade`` and ``toxic`` flag (grade above the lowest).

    The full text is scored. Null or empty texts are treated as having no known terms. Rows are scored
    independently, so duplicates and null ids do not affect the results.
    """
    return documents.select(
        "doc_id", _predict_severity(documents, model).alias("severity")
    ).select("doc_id", "severity.*")


def drop_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Drop the rows of ``documents`` that :func:`score` classifies as toxic, without a shuffle."""
    return documents.filter(~_predict_severity(documents, model)["toxic"])


def _predict_severity(documents: DataFrame, model: SeverityModel) -> Column:
    model_bc = broadcast(documents.sparkSession, model)
    return_type = "struct<expected_severity: double, grade: int, toxic: boolean>"
    return map_texts(
        valid_utf8_text(), lambda texts: model_bc.value.predict(texts), return_type
    )


def _select_significant_terms(
    examples: DataFrame, grade_counts: dict[int, int], max_terms: int
) -> np.ndarray:
    """Select the terms most significantly associated with higher grades, given the example count of each grade."""

    def z_score(grade: int) -> Column:
        base_rate = sum(
            count for other_grade, count in grade_counts.items() if other_grade > grade
        ) / sum(grade_counts.values())
        return (count_if(col("grade") > grade) - base_rate * F.count("*")) / sqrt(
            base_rate * (1 - base_rate) * F.count("*")
        )

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        terms = _hash_terms(texts)
        term_sets = [sorted_distinct(terms[i]) for i in range(len(terms))]
        return RaggedArray.of_lengths(
            np.concatenate(term_sets), list(map(len, term_sets))
        ).to_arrow()

    doc_terms = examples.select(
        "grade",
        map_texts(col("text"), extract_distinct_terms, "array<long>").alias("terms"),
    )
    max_z_score = array_max(F.array(*map(z_score, sorted(grade_counts)[:-1]))).alias(
        "evidence"
    )
    # Use explode_outer: with explode, the optimizer adds a filter that computes all terms a second time.
    doc_terms = doc_terms.select("grade", explode_outer("terms").alias("term"))
    term_stats = doc_terms.groupBy("term").agg(
        max_z_score, F.count("term").alias("uses")
    )
    top_terms = (
        term_stats.filter(f"uses > 1 AND evidence >= {MIN_EVIDENCE}")
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    def vectorize(texts: pa.Array) -> pa.Array:
        matrix = _extract_features(texts, terms)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        arrays = [
            RaggedArray(matrix.columns.astype(np.int32), offsets),
            RaggedArray(matrix.values.astype(np.float32), offsets),
        ]
        return pa.StructArray.from_arrays(
            [array.to_arrow() for array in arrays], ["columns", "values"]
        )

    features_col = map_texts(
        col("text"), vectorize, "struct<columns: array<int>, values: array<float>>"
    )
    vectorized = examples.select(
        "grade", xxhash64("text").alias("order"), features_col.alias("found")
    )
    table = vectorized.select("grade", "order", "found.*").toArrow().sort_by("order")
    columns, values = (
        RaggedArray.of_lists(table[name].combine_chunks())
        for name in ("columns", "values")
    )
    features = SparseMatrix(
        columns.owners(), columns.values, values.values, (len(table), len(terms))
    )
    return features, table["grade"].to_numpy()


def _hash_terms(texts: pa.Array) -> RaggedArray:
    """Return each text's interleaved word and stem hashes, offset by form index to distinguish stems from short words."""
    forms = hash_words_and_stems(texts, STEM_BYTES)
    hashes = np.stack(
        [form.values + np.uint64(form_index) for form_index, form in enumerate(forms)],
        axis=1,
    )
    return RaggedArray(hashes.ravel(), forms[0].offsets * len(forms))


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseMatrix:
    """Return square roots of vocabulary term counts, length-normalized to discount chance matches in long texts."""
    terms = _hash_terms(texts)
    # Prefilter on the top 16 bits of each hash so that nearly all terms skip the binary search.
    prefix_filter = np.zeros(1 << 16, bool)
    prefix_filter[vocabulary >> 48] = True
    positions = np.flatnonzero(prefix_filter.take((terms.values >> 48).view(np.int64)))
    columns = np.searchsorted(vocabulary[:-1], terms.values[positions])
    in_vocabulary = vocabulary[columns] == terms.values[positions]

    flat_indices = terms.owner_at(positions) * len(vocabulary) + columns
    flat_indices, counts = np.unique(flat_indices[in_vocabulary], return_counts=True)
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    word_counts = terms.lengths[rows] / (1 + len(STEM_BYTES))
    return SparseMatrix(
        rows,
        columns,
        np.sqrt(counts / (1 + word_counts / _SHORT_TEXT_WORDS)),
        (len(texts), len(vocabulary)),
    )
