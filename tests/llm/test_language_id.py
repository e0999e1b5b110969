import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowatlas.llm import language_id, queries
from tests.llm.texts import EDGE_CASE_ROWS, collect_row_counts, create_documents_df

LABELLED_TEXTS = [
    ("en", "the cat and the hat"),
    ("en", "with this and that"),
    ("de", "die katze und der hut"),
    ("ru", "кошка и шляпа"),
    ("de", None),
    (None, "no label"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(
        spark.createDataFrame(LABELLED_TEXTS, "lang string, text string")
    )


def ngrams(text):
    padded = "   " + "".join(word + " " for word in (text or "").split()) + "  "
    return [
        padded[end - size : end]
        for end in range(4, len(padded) + 1)
        for size in (1, 2, 3, 4)
    ]


def test_scores_match_naive_bayes_on_unhashed_ngrams(model):
    counts_by_language = {language: Counter() for language in model.languages}
    for language, text in LABELLED_TEXTS[:-1]:
        counts_by_language[language].update(ngrams(text))
    vocabulary = set().union(*counts_by_language.values())
    for text in ["a", "he", "und", "e d", "q"]:
        joint_scores = {
            language: sum(label == language for label, _ in LABELLED_TEXTS)
            * math.prod(
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
                for ngram in ngrams(text)
                if ngram in vocabulary
            )
            for language, counts in counts_by_language.items()
        }
        best_language = max(joint_scores, key=joint_scores.get)
        prediction = model.predict(pa.array(["neighbour", text, "neighbour"]))[
            1
        ].as_py()
        assert prediction == {
            "lang_pred": best_language,
            "score": pytest.approx(
                joint_scores[best_language] / sum(joint_scores.values()), rel=1e-4
            ),
        }


def test_predict_uses_full_text_and_ignores_case_and_punctuation(model):
    texts = ["the cat " * 10_000 + "der hut " * 30_000, "ШЛЯПА!!! 123", "шляпа"]
    long_pred, uppercase_pred, plain_pred = model.predict(pa.array(texts)).to_pylist()
    assert (
        long_pred["lang_pred"] == "de"
        and uppercase_pred == plain_pred
        and plain_pred["lang_pred"] == "ru"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (20, "12 + 3 😀 \u0301"), (21, "日本")]
    result_df = language_id.identify(create_documents_df(spark, rows), model)
    result_df = result_df.selectExpr(
        "doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
    )
    assert collect_row_counts(result_df) == Counter(
        (doc_id, not any(map(str.isalpha, text or "")), True) for doc_id, text in rows
    )
    assert language_id.identify(create_documents_df(spark, []), model).count() == 0


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = language_id.train(
        spark.createDataFrame(LABELLED_TEXTS[-1:], "lang string, text string")
    )
    assert collect_row_counts(
        language_id.identify(create_documents_df(spark, [(1, "words")]), empty_model)
    ) == {(1, "und", 0.0): 1}


def test_predict_breaks_ties_alphabetically(spark):
    tied_model = language_id.train(
        spark.createDataFrame(
            [("b", "same"), ("a", "same")], "lang string, text string"
        )
    )
    assert tied_model.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]


def test_query_accuracy_on_held_out_documents(spark, corpus_dir):
    true_languages = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    result_df = queries.predicted_languages(spark, corpus_dir)
    assert result_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    held_out_rows = result_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == {
        doc_id for doc_id in true_languages if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(
        row.lang_pred == true_languages[row.doc_id] for row in held_out_rows
    ) >= 0.98 * len(held_out_rows)
