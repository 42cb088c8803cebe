"""Tests for shuffle and write volume when tables are too large to broadcast. All data is synthetic."""

import pyarrow.parquet as pq
import pytest

from larkhouse import schemas
from larkhouse.jobs.warehouse import MERGE_KEYS, Warehouse
from larkhouse.operators import merge, sieve
from larkhouse.queries import loads as statements
from larkhouse.sources import loads, tables
from larkhouse.sources.literals import create_local_df
from larkhouse.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_detection,
    load_duckdb,
    make_reading,
    collect_sorted_rows,
    measure_shuffle_rows,
)

TIMES = [
    f"2026-10-0{day}T{minute // 60:02}:{minute % 60:02}:00"
    for day in (4, 5)
    for minute in range(0, 1440, 5)
]
FLEET = {
    "detections": [
        make_detection(i, ts, device)
        for device in (1, 2, 3)
        for i, ts in enumerate(TIMES)
    ],
    "raw_telemetry": [
        make_reading(f"{ts}+00:00", device=device)
        for device in (1, 2, 3)
        for ts in TIMES
    ],
}
ROWS = 3 * len(TIMES)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def large_merges(monkeypatch):
    """Treat source snapshots and change sets as large, while still allowing the prefilter to be broadcast."""
    monkeypatch.setattr(merge, "reads_little", lambda df: False)
    monkeypatch.setattr(tables, "reads_little", lambda df: False)
    monkeypatch.setattr(loads, "is_small", lambda df: False)


@pytest.mark.parametrize("name", FLEET)
def test_large_merge_does_not_shuffle_unchanged_rows(
    spark, warehouse, large_merges, name
):
    table, (inserted, deleted, updated, *unchanged) = (
        warehouse.bronze[name],
        FLEET[name],
    )
    table.replace(create_local_df(spark, [deleted, updated, *unchanged], table.schema))
    source_rows = [inserted, (*updated[:3], None, *updated[4:]), *unchanged]
    source_df = materialize(
        create_local_df(spark, [*source_rows, unchanged[-1]], table.schema)
    )
    report = []

    def run_merge():
        report.extend(
            collect_sorted_rows(
                loads.merge_snapshot(table, source_df, MERGE_KEYS[name])
            )
        )

    assert 0 < measure_shuffle_rows(spark, run_merge) < ROWS / 2
    assert [row[2:] for row in report] == [
        (575, 575, 1, 1, 1),
        (576, 576, 0, 0, 0),
        (576, 576, 0, 0, 0),
    ]
    assert_same_rows(table.read(), source_rows)


def test_merge_compares_identical_blocks_with_duplicate_or_null_keys(
    spark, large_merges
):
    conflicting_rows = [
        make_reading("2026-10-05T07:00:00Z", celsius) for celsius in (1.0, 2.0)
    ]
    df = create_local_df(
        spark,
        [*FLEET["raw_telemetry"][:100], *conflicting_rows, make_reading(None)],
        schemas.RAW_TELEMETRY,
    )
    plan = merge.plan_merge(df, df, schemas.READING_KEY)
    assert collect_sorted_rows(plan.verdicts) == [(1, 102, 103, "accepted")]
    assert collect_sorted_rows(plan.changes.select("change_type")) == [
        ("delete",),
        ("insert",),
        ("update",),
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (statements.merge_detections, statements.MERGED_DETECTIONS_SQL),
        (statements.merge_telemetry, statements.MERGED_READINGS_SQL),
        (statements.bronze_merge_load, statements.MERGE_REPORT_SQL),
    ],
    ids=["detections", "readings", "report"],
)
def test_prefilter_false_positives_do_not_affect_results(
    spark, awkward, large_merges, monkeypatch, query, statement
):
    monkeypatch.setattr(sieve, "VALUES_PER_WORD", 20)
    with load_duckdb(awkward) as db:
        assert_same_rows(query(spark, awkward), db.sql(statement))


@pytest.mark.parametrize("name", FLEET)
def test_large_initial_load_deduplicates_without_full_shuffle(
    spark, warehouse, large_merges, name
):
    table, report = warehouse.bronze[name], []
    source_df = materialize(
        create_local_df(spark, [*FLEET[name], FLEET[name][0]], table.schema)
    )

    def run_merge():
        report.extend(
            collect_sorted_rows(
                loads.merge_snapshot(table, source_df, MERGE_KEYS[name])
            )
        )

    assert measure_shuffle_rows(spark, run_merge) < ROWS / 2
    assert report == [(device, "accepted", 576, 0, 576, 0, 0) for device in (1, 2, 3)]
    assert_same_rows(table.read(), FLEET[name])
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(table.path)
    } == {"ZSTD"}


def test_copy_in_repartitions_to_avoid_small_files(spark, warehouse, large_merges):
    table = warehouse.bronze["detections"]
    table.copy_in(
        create_local_df(spark, FLEET["detections"][:280], table.schema).repartition(40)
    )
    assert len(list_data_files(table.path)) == 1


def test_exports_are_compressed_with_zstandard(spark, tmp_path):
    df = create_local_df(spark, FLEET["detections"], schemas.DETECTIONS)
    assert_same_rows(
        tables.export_parquet(df, str(tmp_path), "detections"), FLEET["detections"]
    )
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(tmp_path)
    } == {"ZSTD"}
