"""Tests for exact deduplication, checked against grouping by the full text."""

import re
from collections import defaultdict

import duckdb
import pytest

from larkhouse.llm.exact_dedup import (
    HASH_BASE,
    FingerprintConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
    fingerprint_texts,
)
from larkhouse.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_document,
    make_docs_df,
    lower_ascii,
    texts_to_df,
    random_texts,
)
from tests.support import assert_same_rows, collect_sorted_rows


def expected_duplicate_groups(rows, normalise):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normalise(text)].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def found(spark, rows, config):
    return collect_sorted_rows(
        find_exact_duplicates(make_docs_df(spark, rows), config).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    texts = ["", "\x00", "seven b", "Grüße 😀 " * 40]
    config = FingerprintConfig(chunk_bytes=chunk_bytes)
    expected = [
        (
            len(data),
            sum(byte * HASH_BASE**i for i, byte in enumerate(data)) % config.modulus,
        )
        for data in map(str.encode, texts)
    ]
    duplicated_docs = texts_to_df(spark, texts).union(texts_to_df(spark, texts))
    assert collect_sorted_rows(
        fingerprint_texts(duplicated_docs, config).select("fingerprint.*")
    ) == collect_sorted_rows(expected * 2)


def test_handles_edge_cases_and_long_texts_differing_in_last_byte(spark):
    rows = [
        *EDGE_CASE_ROWS,
        make_document(20, LONG_TEXT.upper()),
        make_document(21, LONG_TEXT[:-1] + "!"),
    ]
    rows += [make_document(22, "É"), make_document(23, "é"), make_document(None, "É")]
    assert found(spark, rows, FingerprintConfig(fold_case=True)) == collect_sorted_rows(
        expected_duplicate_groups(rows, lower_ascii)
    )


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    rows = [
        make_document(i % 250, text)
        for i, text in enumerate(random_texts("aAb", 300, 5))
    ]
    assert found(
        spark, rows, FingerprintConfig(chunk_bytes=2, modulus=3)
    ) == collect_sorted_rows(expected_duplicate_groups(rows, str))


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [
        make_document(1, "a"),
        make_document(2, "a", source="x"),
        *[make_document(2, "a", source="b")] * 2,
        make_document(None, None),
    ]
    assert collect_sorted_rows(
        drop_exact_duplicates(make_docs_df(spark, rows * 2))
    ) == [rows[2], rows[4]]


def test_deduplication_shuffles_text_column_once(spark, sample, as_if_large, capsys):
    drop_exact_duplicates(spark.read.parquet(f"{sample}/documents.parquet")).explain(
        "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1


def test_sample_report_matches_reference_sql(spark, sample):
    with duckdb.connect() as db:
        db.read_parquet(f"{sample}/documents.parquet").create("documents")
        assert_same_rows(exact_duplicates(spark, sample), db.sql(EXACT_DUPLICATES_SQL))
