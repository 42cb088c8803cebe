"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from larkhouse.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, make_docs_df, generate_prose
from tests.llm.test_packing import assert_valid_layout
from tests.support import collect_sorted_rows

CLEAN_DOCS = [
    make_document(
        100 + 4 * seed + i, generate_prose(seed, 300, lang), lang, f"source{seed % 3}"
    )
    for seed in range(20, 35)
    for i, lang in enumerate(("en", "de", "fr", "es"))
]


def test_each_stage_produces_expected_rows(spark, tmp_path):
    (exact_dup_id, exact_dup_text, *_), (near_dup_id, near_dup_text, *_) = (
        CLEAN_DOCS[0],
        CLEAN_DOCS[4],
    )
    injected_docs = [
        make_document(1, None),
        make_document(2, "404 :-("),
        make_document(900, exact_dup_text.upper()),
        make_document(901, near_dup_text + "\n\n"),
    ]
    make_docs_df(spark, CLEAN_DOCS + injected_docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert tuple(docs_df.columns) == corpus_pipeline.COLUMNS
        outputs.append(collect_sorted_rows(docs_df))
    filtered, exact_deduped, near_deduped, mixed = outputs
    assert filtered == collect_sorted_rows(CLEAN_DOCS + injected_docs[2:])
    assert exact_deduped == [row for row in filtered if row[0] != exact_dup_id]
    assert near_deduped == [
        row for row in exact_deduped if row[0] != 901
    ] and near_dup_id in {row[0] for row in near_deduped}
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert len(mixed) == pytest.approx(1.5 * len(near_deduped), abs=2)
    assert_valid_layout(corpus_pipeline.run(spark, str(tmp_path)), mixed)


def test_unlabelled_documents_become_padded_sequences(spark, tmp_path):
    make_docs_df(
        spark, [make_document(1, generate_prose(1), None), make_document(2, "?!", None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.write_sequences(spark, str(tmp_path), f"{tmp_path}/sequences")
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert set(sequence.doc_ids) == {1} and len(sequence.ids) == 4 * 2048


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(spark, name, stage):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "0 AS score", "false AS kept", "0 AS copies", "'x' AS length"
    )
    result_df = stage(spark, docs_df, "unused")
    if name == "packing":
        assert_valid_layout(result_df, EDGE_CASE_ROWS)
    else:
        assert set() < set(collect_sorted_rows(result_df)) <= set(EDGE_CASE_ROWS)
    empty_result_df = stage(spark, materialize(docs_df.limit(0)), "unused")
    assert empty_result_df.dtypes == result_df.dtypes and empty_result_df.isEmpty()
