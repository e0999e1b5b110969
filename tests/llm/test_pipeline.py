from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flowatlas.storage import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    apply_random_edits,
    generate_text,
    create_documents_df,
)


def test_each_stage_drops_only_expected_rows(spark, corpus_dir):
    benchmark_text = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"][0].as_py()
    page = generate_text(300, "page")
    # The toxic text is synthetic test data.
    toxic_text = f"You stupid idiot, {generate_text(40, 0)}, worthless moron!"
    injected_texts = [
        toxic_text,
        page,
        page,
        apply_random_edits(page, 2, 0),
        f"{generate_text(90, 1)} {benchmark_text}",
    ]
    documents_df = create_documents_df(
        spark, EDGE_CASE_ROWS + list(enumerate(injected_texts, 100))
    )
    expected_dropped_ids = {
        "toxicity": [100],
        "exact_dedup": [1, 6, None, None, 101],
        "jaccard_join": [5, 103],
        "decontamination": [104],
    }

    *filter_stages, (last_stage_name, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    assert [name for name, _ in filter_stages] == list(
        expected_dropped_ids
    ) and last_stage_name == "packing"
    for name, stage in filter_stages:
        input_df = documents_df
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        assert documents_df.dtypes == input_df.dtypes and collect_row_counts(
            documents_df
        ) <= collect_row_counts(input_df)
        assert collect_row_counts(input_df, "doc_id") - collect_row_counts(
            documents_df, "doc_id"
        ) == Counter((doc_id,) for doc_id in expected_dropped_ids[name])
    assert collect_row_counts(
        packing_stage(spark, documents_df, corpus_dir).filter("start = 0"), "doc_id"
    ) == collect_row_counts(documents_df, "doc_id")


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_empty_input(spark, corpus_dir, name):
    assert (
        dict(corpus_pipeline.PIPELINE_STAGES)[name](
            spark, create_documents_df(spark, []), corpus_dir
        ).count()
        == 0
    )


def test_run_packs_most_sample_documents_without_duplicate_texts(
    spark, corpus_dir, corpus
):
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus_dir).filter("start = 0").collect()
    ]
    assert (
        0.7 * len(corpus)
        < len(packed_ids)
        == len(set(map(dict(corpus).get, packed_ids)))
        < 0.9 * len(corpus)
    )
