import os
import random
from collections import Counter

import numpy as np
import pytest

from flowatlas.llm import ordinal_regression, toxicity
from flowatlas.llm.documents import read_table
from flowatlas.llm.ordinal_regression import SparseMatrix
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_text,
    create_documents_df,
)

# Synthetic insults keyed by grade, in increasing order of severity.
INSULTS = {
    0: [],
    1: ["snorf", "blerg"],
    2: ["grunkle", "zorch"],
    5: ["vrakk", "quazzle"],
}
LABELS_SCHEMA = "doc_id long, grade int"


def graded_text(number):
    grade = sorted(INSULTS)[number % 4]
    insults = random.Random(number).choices(INSULTS[grade], k=2) if grade else []
    return grade, " ".join([generate_text(30, number), *insults])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(100 + i, *graded_text(i)) for i in range(400)]
    labels = [row[:2] for row in rows] + [
        (100, None),
        (None, 5),
        (103, 0),
        (1, 0),
        (6, 0),
        (7, 0),
        (9999, 5),
    ]
    return toxicity.train(
        create_documents_df(spark, [row[::2] for row in rows] + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 1.0, 0.0, 3.0])
    thresholds = np.array([0.5, 2.0, 4.5])
    features = rng.random((20_000, 4)) < 0.4
    grades = (
        (features @ weights + rng.logistic(size=len(features)))[:, None] > thresholds
    ).sum(axis=1)
    fitted_params = ordinal_regression.fit(
        SparseMatrix(*features.nonzero(), np.ones(features.sum()), features.shape),
        grades,
        penalty=0,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.1
    )


def test_predicts_correct_grades_for_unseen_documents(spark, model):
    grades, texts = zip(*map(graded_text, range(1000, 1100)))
    scored_rows = (
        toxicity.score(create_documents_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert np.all(np.diff(model.thresholds) > 0)
    assert [(row.grade, row.toxic) for row in scored_rows] == [
        (grade, grade > 0) for grade in grades
    ]
    assert [row.expected_severity for row in scored_rows] == pytest.approx(
        grades, abs=0.5
    )


def test_filter_keeps_edge_case_rows_and_detects_toxicity_at_end_of_text(spark, model):
    filtered_df = toxicity.drop_toxic(
        create_documents_df(
            spark,
            [*EDGE_CASE_ROWS, (50, generate_text(5000, "long") + " Vrakk, quazzles!")],
        ),
        model,
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        create_documents_df(spark, EDGE_CASE_ROWS)
    )
    assert toxicity.drop_toxic(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 0)], [(2, 0), (3, 0), (4, 1)]],
    ids=["none", "one grade", "no term"],
)
def test_predicts_non_toxic_when_training_data_is_insufficient(spark, labels):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = toxicity.score(
        documents_df,
        toxicity.train(documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    assert collect_row_counts(scored_df, "doc_id", "toxic") == Counter(
        (doc_id, False) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_accuracy_on_held_out_sample_labels(spark, data_root):
    documents_df, labels_df = (
        read_table(spark, os.path.join(data_root, "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.train(
        documents_df,
        labels_df.filter("doc_id % 4 != 0").selectExpr("doc_id", "toxic AS grade"),
    )
    held_out_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    confusion_matrix = collect_row_counts(
        toxicity.score(documents_df, model).join(held_out_df, "doc_id"),
        "truth",
        "toxic",
    )
    assert confusion_matrix[True, False] <= 0.1 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False]
