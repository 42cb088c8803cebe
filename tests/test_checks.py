"""Tests for data quality, schema contract and parity checks. Each must fail on invalid rows and pass on valid ones."""

from datetime import timedelta

import pytest

from larkhouse.errors import VerificationFailure
from larkhouse.jobs.drills import check_idempotent
from larkhouse.queries.quality import gold_contract_check, gold_parity_check
from larkhouse.sources.literals import create_local_df
from tests.support import at, collect_sorted_rows

NOW = at("2026-01-01 12:00")


@pytest.fixture
def tables(spark):
    child_rows = [
        (1, 1, "High", 0.0),
        (1, 1, "Odd", 1.0),
        (2, 1, None, 1.5),
        (2, None, "High", None),
        (2, None, "Odd", -1.0),
    ]
    reading_rows = [
        (1, NOW - timedelta(minutes=180)),
        (2, NOW - timedelta(minutes=181)),
        (3, None),
    ]
    return {
        "child": create_local_df(
            spark,
            [*child_rows, (2, 9, "High", 0.5)],
            "device int, id int, tier string, score double",
        ),
        "parent": create_local_df(spark, [(1,), (None,)], "key int"),
        "readings": create_local_df(
            spark, reading_rows, "device int, taken timestamp_ntz"
        ),
    }


def test_contract_check_reports_all_schema_mismatch_types(spark, awkward):
    report = collect_sorted_rows(gold_contract_check(spark, awkward))
    assert [row[-1] for row in report if row[0] == "gold_detection_facts"] == [
        "ok"
    ] * 11
    assert {
        ("detections", "detected_at", "timestamp_ntz", "bigint", "wrong_type"),
        ("silver_detections", "confidence_tier", "string", None, "missing"),
        ("silver_detections", "is_unlikely", None, "int", "unexpected"),
    } <= set(report)


ROWS = [(1, "a", None), (1, "a", None), (2, "b", "c"), (None, None, None)]


def test_parity_check_writes_both_totals_to_output_dir_for_empty_input(
    spark, empty, tmp_path
):
    gold_parity_check(spark, empty, str(tmp_path))
    totals_df = spark.read.parquet(f"{tmp_path}/parity_totals.parquet")
    assert collect_sorted_rows(totals_df) == [
        ("local_dates", 0, 0, 0),
        ("utc_dates", 0, 0, 0),
    ]


def test_non_idempotent_step_raises_verification_error():
    table = []
    with pytest.raises(VerificationFailure):
        check_idempotent(lambda: table.append(1), lambda: len(table))
