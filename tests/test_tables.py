"""Tests for table storage, including partitioned writes and atomicity on failure."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from larkhouse.errors import ConfigurationError, EmptySourceError, SchemaMismatchError
from larkhouse.schemas import INT, TIME, build_schema
from larkhouse.sources import files, scratch
from larkhouse.sources.literals import create_local_df
from larkhouse.sources.partitions import Partitioning
from larkhouse.sources.tables import Table, read_table
from tests.support import at, list_data_files, collect_sorted_rows

SCHEMA = build_schema(id=INT, seen=TIME)
ROWS = [
    (1, at("2026-10-05")),
    (2, at("2026-10-11 23:59")),
    (3, at("2026-10-12")),
    (4, at("1970-01-01")),
    (5, None),
]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = Table(spark, f"{tmp_path}/table", SCHEMA, Partitioning("seen"))
    stored_table.replace(create_local_df(spark, ROWS, SCHEMA))
    return stored_table


def commit_change(table, df, partitions, adding=()):
    table.draft_change(df, partitions, adding).commit()


def test_partitions_by_week_with_sentinels_for_null_or_out_of_range_timestamps(
    spark, table
):
    assert table.partitions() == [
        "2000-01-01",
        "2026-10-05",
        "2026-10-12",
        "2100-01-01",
    ]
    assert collect_sorted_rows(table.read(["2026-10-05"])) == ROWS[:2]
    assert (
        collect_sorted_rows(read_table(spark, table.path))
        == collect_sorted_rows(spark.read.parquet(*table.folders()))
        == ROWS
    )


def test_rewrite_can_read_from_target_table_and_empty_a_partition(table):
    unchanged_files = table.read(["2026-10-12"]).inputFiles()
    moved_df = table.read(["2026-10-05"]).selectExpr(
        "id", "seen + INTERVAL 28 DAYS AS seen"
    )
    commit_change(table, moved_df, ["2026-10-05"], adding=["2026-11-02"])
    assert table.partitions() == [
        "2000-01-01",
        "2026-10-12",
        "2026-11-02",
        "2100-01-01",
    ]
    assert table.read(["2026-10-12"]).inputFiles() == unchanged_files
    assert table.read().count() == len(ROWS)


def test_failed_writes_preserve_existing_rows(spark, table, monkeypatch):
    def raise_os_error(*_):
        raise OSError("stopped")

    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().selectExpr("IF(id = 3, raise_error('lost'), id) AS id", "seen")
        )
    with pytest.raises(SchemaMismatchError, match="id is wrong_type"):
        table.replace(table.read().selectExpr("string(id) AS id", "seen"))
    with pytest.raises(PySparkException, match="rows fall in 2026-10-12"):
        commit_change(table, table.read(["2026-10-05", "2026-10-12"]), ["2026-10-05"])
    with pytest.raises(OSError, match="stopped"):
        table.replace(table.read().limit(1), audit=raise_os_error)
    monkeypatch.setattr(files, "write_note", raise_os_error)
    with pytest.raises(OSError, match="stopped"):
        commit_change(table, table.read().limit(0), table.partitions())
    assert collect_sorted_rows(table.read()) == ROWS


def test_rewrite_rejects_schema_or_partitioning_mismatch(table):
    widened_table = replace(table, schema=build_schema(SCHEMA, extra=INT))
    with pytest.raises(SchemaMismatchError, match="extra"):
        commit_change(
            widened_table,
            table.read().selectExpr("*", "1 AS extra"),
            table.partitions(),
        )
    with pytest.raises(ConfigurationError, match="other partitions"):
        commit_change(
            replace(table, partitioning=Partitioning("seen", "day")),
            table.read(),
            table.partitions(),
        )


def test_replace_retains_only_two_versions(table):
    files_per_version = len(list_data_files(table.path))
    for _ in range(3):
        table.replace(table.read())
    assert len(list_data_files(table.path)) == 2 * files_per_version


def test_emptied_partition_does_not_return_stale_rows(table):
    table.replace(table.read())
    commit_change(table, table.read().limit(0), ["2026-10-05"])
    assert collect_sorted_rows(table.read()) == ROWS[2:]
    assert (
        collect_sorted_rows(table.replace(table.read().filter("id = 3"))) == ROWS[2:3]
    )


def test_appended_rows_stay_in_separate_files_until_compaction(spark, table):
    appended_rows = [(i, at("2026-10-06")) for i in (6, 7, 8)]
    for row in appended_rows:
        draft = table.draft_change(
            create_local_df(spark, [row], SCHEMA), [], ["2026-10-05"]
        )
        assert collect_sorted_rows(draft.written()) == [
            row
        ] and row not in collect_sorted_rows(table.read())
        draft.commit(run=row[0])
    table.compact(max_pieces=4)
    assert len(table.folders()) == 7
    table.compact(max_pieces=3)
    assert (
        len(table.folders()) == 4
        and table.last_run() == 8
        and collect_sorted_rows(table.read()) == ROWS + appended_rows
    )


def test_empty_table_preserves_schema(spark, table):
    table.replace(table.read().limit(0))
    assert table.exists() and read_table(spark, table.path).dtypes == [
        ("id", "int"),
        ("seen", "timestamp_ntz"),
    ]
    with pytest.raises(EmptySourceError, match="holds no table"):
        read_table(spark, f"{table.path}-other")


def test_partition_pruning_keeps_partitions_overlapping_date_range():
    partitions = ["2000-01-01", "2026-10-05", "2026-10-12", "2100-01-01"]
    prune_partitions = Partitioning("seen").between
    assert (
        prune_partitions(partitions, date(2026, 10, 11), date(2026, 10, 12))
        == partitions[1:3]
    )
    assert prune_partitions(partitions, None, date(1970, 1, 1)) == partitions[:1]
    assert prune_partitions(partitions, date(2500, 1, 1), None) == partitions[3:]
    assert prune_partitions([], None, date(2026, 1, 1)) == []


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.scratch_scope(spark) as scratch_dir:
        scratch.materialize(spark.range(3))
        assert scratch_dir.startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and list_data_files(scratch_dir)
    assert not Path(scratch_dir).exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
