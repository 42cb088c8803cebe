"""Tests for filtering documents using keep/drop decisions computed on row keys."""

import pytest

from larkhouse.llm.row_keys import ROW_KEY, select_retained_docs
from larkhouse.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, make_docs_df
from tests.support import collect_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *(make_document(doc_id, f"text {doc_id % 50}") for doc_id in range(100, 700)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(make_docs_df(spark, ROWS))


def verdicts(docs, keep_condition):
    is_first_row = "row_number() OVER (PARTITION BY row_key ORDER BY row_key) = 1"
    keys_df = docs.selectExpr("doc_id", f"{ROW_KEY} AS row_key")
    return materialize(
        keys_df.selectExpr("row_key", f"{is_first_row} AND {keep_condition} AS kept")
    )


@pytest.mark.parametrize(
    ("bitmap_words", "scans"),
    [(1 << 20, 2), (16, 2), (1, 1)],
    ids=["sparse", "crowded", "full"],
)
def test_retained_rows_are_independent_of_bitmap_saturation(
    docs, bitmap_words, scans, capsys
):
    retained_df = select_retained_docs(
        docs, verdicts(docs, "NOT doc_id % 3 <=> 0"), bitmap_words
    )
    retained_df.explain("formatted")
    read_schemas = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sum("text:string" in schema for schema in read_schemas) == scans
    assert collect_sorted_rows(retained_df) == collect_sorted_rows(
        {row for row in ROWS if (row[0] is None or row[0] % 3) and row[3] != "wiki"}
    )


def test_handles_all_or_no_keys_retained(docs):
    assert collect_sorted_rows(
        select_retained_docs(docs, verdicts(docs, "true"))
    ) == collect_sorted_rows({row for row in ROWS if row[3] != "wiki"})
    assert select_retained_docs(docs, verdicts(docs, "false")).isEmpty()
