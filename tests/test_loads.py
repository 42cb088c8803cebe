"""Tests for merging snapshots and upserting batches into target tables."""

import pyarrow.parquet as pq
import pytest

from larkhouse import schemas
from larkhouse.errors import SchemaMismatchError, VerificationFailure
from larkhouse.jobs.drills import repair_drill
from larkhouse.jobs.warehouse import Warehouse
from larkhouse.operators import merge
from larkhouse.queries.loads import merge_history
from larkhouse.sources import loads, tables
from larkhouse.sources.literals import create_local_df
from larkhouse.sources.loads import merge_snapshot, upsert_rows
from larkhouse.sources.tables import Table
from tests import plain_python
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_detection,
    load_duckdb,
    make_reading,
    collect_sorted_rows,
)

KEY = schemas.DETECTION_KEY
STORED_DETECTIONS = [make_detection(i, f"2026-10-{i:02}") for i in range(1, 21)]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def detections(spark):
    return lambda rows: create_local_df(spark, rows, schemas.DETECTIONS)


@pytest.fixture
def table(warehouse, detections):
    warehouse.bronze["detections"].replace(detections(STORED_DETECTIONS))
    return warehouse.bronze["detections"]


def test_snapshot_size_check_requires_90_percent_of_distinct_keys(detections):
    target = [
        make_detection(i, None, device) for device in (1, 2, 3) for i in range(100)
    ]
    source = [
        make_detection(i, None, device)
        for device, size in ((1, 90), (2, 89), (4, 1))
        for i in range(size)
    ]
    assert collect_sorted_rows(
        merge.check_snapshot_size(detections(target), detections(source * 2), KEY)
    ) == [
        (1, 90, 100, "accepted"),
        (2, 89, 100, "refused"),
        (3, 0, 100, "not_delivered"),
        (4, 1, 0, "accepted"),
    ]


def test_merge_writes_only_changed_partitions_and_is_idempotent(table, detections):
    moved = make_detection(2, "2026-10-19", confidence=None)
    source = [moved, *STORED_DETECTIONS[2:], make_detection(21, "2026-12-01")]
    unchanged_files = table.read(["2026-10-05", "2026-10-12"]).inputFiles()

    assert collect_sorted_rows(merge_snapshot(table, detections(source), KEY)) == [
        (1, "accepted", 20, 20, 1, 1, 1)
    ]
    assert_same_rows(table.read(), source)
    assert table.read(["2026-10-05", "2026-10-12"]).inputFiles() == unchanged_files

    files_before_rerun = list_data_files(table.path)
    assert collect_sorted_rows(merge_snapshot(table, detections(source), KEY)) == [
        (1, "accepted", 20, 20, 0, 0, 0)
    ]
    assert list_data_files(table.path) == files_before_rerun


def count_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_merge_appends_inserts_and_rewrites_only_updated_bucket(table, detections):
    rows = [
        make_detection(i, "2026-10-05", device)
        for device in range(1, 13)
        for i in range(10)
    ]
    table.replace(detections(rows))
    files_before = list_data_files(table.path)
    rows += [make_detection(i, "2026-10-06") for i in range(10, 15)]
    merge_snapshot(table, detections(rows), KEY)
    assert (
        files_before < list_data_files(table.path)
        and count_rows(list_data_files(table.path) - files_before) == 5
    )

    files_before = list_data_files(table.path)
    rows[0] = make_detection(0, "2026-10-05", confidence=0.1)
    merge_snapshot(table, detections(rows), KEY)
    bucket_row_count = table.read(table.partitions_of(detections(rows[:1]))).count()
    assert (
        count_rows(list_data_files(table.path) - files_before)
        == bucket_row_count
        < len(rows) / 2
    )
    assert_same_rows(table.read(), rows)


def test_large_merge_applies_changes_and_partitions_output_in_one_shuffle(
    table, detections, as_if_large, monkeypatch
):
    writer_calls = []
    original_writer = tables.folder_writer

    def spy_writer(rows, subfolder, regroup):
        writer_calls.append(
            (
                rows._jdf.queryExecution().executedPlan().toString().count("Exchange"),
                regroup,
            )
        )
        return original_writer(rows, subfolder, regroup)

    monkeypatch.setattr(tables, "folder_writer", spy_writer)
    moved = make_detection(2, "2026-10-19", confidence=None)
    updated = make_detection(3, "2026-10-03", label_id=2)
    source = [
        moved,
        updated,
        *STORED_DETECTIONS[3:],
        make_detection(21, "2026-12-01"),
        make_detection(22, None),
    ]
    assert collect_sorted_rows(merge_snapshot(table, detections(source), KEY)) == [
        (1, "accepted", 21, 20, 2, 2, 1)
    ]
    assert_same_rows(table.read(), source)
    assert writer_calls == [(1, False)]


def test_large_partition_is_rewritten_by_multiple_tasks(
    spark, table, detections, as_if_large, monkeypatch, request
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    monkeypatch.setattr(loads, "FILE_BYTES", 100)
    source = [
        *STORED_DETECTIONS[:4],
        make_detection(5, "2026-10-05", label_id=2),
        *STORED_DETECTIONS[5:],
    ]
    merge_snapshot(table, detections(source), KEY)
    assert_same_rows(table.read(), source)
    assert len(table.read(["2026-10-05"]).inputFiles()) > 2


def test_partial_merges_leave_at_most_twice_the_live_rows_on_disk(table, detections):
    days = [f"2026-{month:02}-10" for month in range(1, 9)]
    rows = [make_detection(i, day) for i, day in enumerate(days)]
    table = Table(table.spark, f"{table.path}-other", table.schema, table.partitioning)
    for start in range(len(days)):
        rows[start:] = [
            make_detection(i, days[i], label_id=start) for i in range(start, len(days))
        ]
        merge_snapshot(table, detections(rows), KEY)
    assert_same_rows(table.read(), rows)
    assert count_rows(list_data_files(table.path)) <= 2 * len(rows)


def test_merge_history_shows_bounded_write_amplification(spark, sample):
    history = collect_sorted_rows(merge_history(spark, sample))
    with load_duckdb(sample) as db:
        assert [row[:5] for row in history] == list(plain_python.merge_counts(db))
    for (
        _,
        inserted,
        updated,
        deleted,
        rows_after,
        rows_written,
        bytes_written,
    ) in history:
        assert (
            inserted + updated
            <= rows_written
            <= (rows_after if updated or deleted else inserted)
        )
        assert (bytes_written > 0) == (rows_written > 0)


def test_merge_preserves_target_duplicates_and_never_matches_null_keys(
    spark, warehouse
):
    ts = "2026-10-05T07:00:00Z"
    target = [
        make_reading(ts, 1.0),
        make_reading(ts, 2.0),
        make_reading(ts, 2.0),
        make_reading(None),
        make_reading(None),
    ]
    source = [
        make_reading(ts, 2.0),
        make_reading(None, 5.0),
        make_reading(None, 6.0),
        *(make_reading(text) for text in "abc"),
    ]
    table = warehouse.bronze["raw_telemetry"]
    table.replace(create_local_df(spark, target, table.schema))

    report_df = merge_snapshot(
        table, create_local_df(spark, source, table.schema), schemas.READING_KEY
    )
    assert collect_sorted_rows(report_df) == [(1, "accepted", 5, 5, 4, 1, 2)]
    assert_same_rows(table.read(), [source[0]] * 3 + [source[1], *source[3:]])


def test_merges_key_only_table_without_device_column(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/ids", spark.range(0).schema)
    key = schemas.MergeKey("id")
    for source_df, expected_report, expected_count in (
        (spark.range(10), ("accepted", 10, 0, 10, 0, 0), 10),
        (spark.range(2, 11), ("accepted", 9, 10, 1, 0, 2), 9),
        (spark.range(3), ("refused", 3, 9, 0, 0, 0), 9),
    ):
        assert collect_sorted_rows(merge_snapshot(table, source_df, key)) == [
            expected_report
        ]
        assert table.read().count() == expected_count


def test_upsert_matches_across_partitions_and_keeps_unmatched_rows(
    table, detections, as_if_large
):
    batch = [
        make_detection(1, "2026-12-24", clip_name=None),
        make_detection(30, "2026-10-20"),
    ]
    upsert_rows(table, detections(batch), KEY)
    assert_same_rows(table.read(), STORED_DETECTIONS[1:] + batch)

    files_before_rerun = list_data_files(table.path)
    upsert_rows(table, detections(batch), KEY)
    assert list_data_files(table.path) == files_before_rerun


@pytest.mark.parametrize("load", [merge_snapshot, upsert_rows])
def test_load_rejects_unexpected_columns(table, detections, load):
    with pytest.raises(SchemaMismatchError, match="battery is unexpected"):
        load(table, detections(STORED_DETECTIONS).selectExpr("*", "1 AS battery"), KEY)


def test_repair_drill_reports_changes_and_fails_if_corruption_remains(
    detections, tmp_path
):
    corrupted_rows = [
        make_detection(1, "2026-10-01", confidence=0.1),
        *STORED_DETECTIONS[1:15],
        make_detection(99, None),
    ]
    report_df = repair_drill(
        detections(STORED_DETECTIONS), detections(corrupted_rows), tmp_path
    )
    assert collect_sorted_rows(report_df) == [(1, 1, 5, 1, 1, 20), (1, 2, 0, 0, 0, 20)]
    with pytest.raises(VerificationFailure):
        repair_drill(
            detections(STORED_DETECTIONS),
            detections([*STORED_DETECTIONS, make_detection(1, None, device=2)]),
            tmp_path,
        )
