"""Robustness tests for every operator: empty tables, column name conflicts and task retries."""

import os

import pytest
from pyspark import TaskContext

from larkhouse.llm import queries
from larkhouse.llm.credentials import find_secrets
from larkhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from larkhouse.llm.mixing import mix_sources, assign_cyclic_weights
from larkhouse.llm.packing import pack_pieces
from larkhouse.llm.personal_data import find_personal_data
from larkhouse.llm.quality import judge_quality, with_text_statistics
from larkhouse.llm.sharding import shuffle_into_shards
from larkhouse.llm.simhash import drop_near_duplicates
from larkhouse.llm.tokens import tokenize
from larkhouse.llm.url_filter import UrlModel, classify_urls
from larkhouse.operators.frames import with_column
from larkhouse.session import run_concurrently
from larkhouse.sources.literals import create_local_df
from larkhouse.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, texts_to_df, generate_prose

REPORT_SCHEMAS = {
    queries.personal_data_spans: "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string",
    queries.packed_pieces: "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint",
    queries.secret_spans: "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    queries.quality_verdicts: "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.source_mix: "size bigint, source_size bigint, target double, taken bigint",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.language_predictions: "held_out boolean, lang_pred string, score double",
    queries.shard_layout: "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    queries.exact_duplicates: "keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.near_duplicates: "fingerprint string, component_id bigint",
}

CONFLICTING_COLUMNS = """
    spans parts part serial start offset sequence_id size source_size target copies copy weight place cell room last
    n_words quality kept lang_pred score family shard slot fingerprint row_key keep_id group_size member node host path
    rule verdict span at col _row _place _draw _bytes _bucket _source _chance _rank _whole _serial _words _features
""".split()


def pieces(docs):
    return with_column(
        with_column(docs, "start", "0L"), "length", "1 + coalesce(n_chars, 0) % 9"
    )


URL_LENGTH_MODEL = UrlModel("_features[0] - 2", {}, 0.0)
OPERATORS = {
    "personal data": find_personal_data,
    "tokens": lambda docs: tokenize(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE), 1
    ),
    "packing": lambda docs: pack_pieces(pieces(docs), 16).select(
        "doc_id", "length", "sequence_id", "offset"
    ),
    "secrets": find_secrets,
    "statistics": with_text_statistics,
    "quality": judge_quality,
    "mixing": lambda docs: mix_sources(docs, assign_cyclic_weights(docs, [1, 2])),
    "urls": lambda docs: classify_urls(
        with_column(docs, "url", "source"), queries.URL_RULES, URL_LENGTH_MODEL
    ),
    "language": queries.with_languages,
    "sharding": lambda docs: shuffle_into_shards(docs, 3),
    "exact groups": find_exact_duplicates,
    "exact dedup": drop_exact_duplicates,
    "near dedup": drop_near_duplicates,
}


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("no_corpus")
    make_docs_df(spark, []).write.parquet(f"{input_dir}/documents.parquet")
    create_local_df(spark, [], "page_id bigint, url string").write.parquet(
        f"{input_dir}/pages.parquet"
    )
    return str(input_dir)


@pytest.mark.parametrize("report", REPORT_SCHEMAS)
def test_empty_input_returns_empty_report_with_expected_schema(
    spark, no_corpus, report
):
    result = report(spark, no_corpus)
    assert result.collect() == [] and REPORT_SCHEMAS[report] in ", ".join(
        map(" ".join, result.dtypes)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_column_conflicts_and_task_retries_do_not_change_results(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise OSError("lost")

    docs = materialize(make_docs_df(spark, EDGE_CASE_ROWS))
    conflicting_exprs = (f"'x' AS `{column}`" for column in CONFLICTING_COLUMNS)
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema).selectExpr(
        "*", *conflicting_exprs
    )
    operator = OPERATORS[name]
    expected, actual = run_concurrently(
        spark, lambda: operator(docs).toArrow(), lambda: operator(flaky_docs).toArrow()
    )
    assert len(set(actual.column_names)) == actual.num_columns
    assert (
        sorted(map(repr, actual.select(expected.column_names).to_pylist()))
        == sorted(map(repr, expected.to_pylist()))
        != []
    )


INTERNAL_COLUMNS = ("_id", "_source", "_row", "_place", "_serial", "_draw", "_features")
ROW_RETURNING_OPERATORS = {
    **{
        name: OPERATORS[name]
        for name in (
            "personal data",
            "statistics",
            "mixing",
            "urls",
            "sharding",
            "near dedup",
        )
    },
    "packing": lambda docs: pack_pieces(pieces(docs), 16),
    "exact groups": lambda docs: find_exact_duplicates(docs, carry=INTERNAL_COLUMNS),
}


@pytest.mark.parametrize("name", ROW_RETURNING_OPERATORS)
def test_preserves_input_columns_named_like_internal_columns(spark, name):
    column_exprs = (f"'{column}' || doc_id AS {column}" for column in INTERNAL_COLUMNS)
    docs = texts_to_df(
        spark, [generate_prose(1), generate_prose(2), generate_prose(1), None]
    ).selectExpr("*", *column_exprs)
    rows = (
        ROW_RETURNING_OPERATORS[name](docs)
        .select("doc_id", *INTERNAL_COLUMNS)
        .collect()
    )
    assert rows and all(
        values == [f"{column}{doc_id}" for column in INTERNAL_COLUMNS]
        for doc_id, *values in rows
    )
