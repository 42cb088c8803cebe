"""Tests for creating backups and restoring from a directory that includes invalid backups."""

import json
import shutil
from datetime import timedelta

import pytest

from larkhouse import schemas
from larkhouse.errors import EmptySourceError
from larkhouse.jobs import backup
from larkhouse.jobs.warehouse import Warehouse
from larkhouse.sources.literals import create_local_df
from tests.support import at, list_data_files, collect_sorted_rows

NOON = at("2026-10-05 12:00")


def test_retention_keeps_latest_seven_backups_and_reports_expired(spark, tmp_path):
    older_backups = [tmp_path / f"ids_202610{day:02}_030200" for day in range(1, 9)]
    backup.back_up_tables(
        spark, {"ids": spark.range(2)}, tmp_path, at("2026-10-01 03:02")
    )
    for path in (
        *older_backups[1:],
        tmp_path / "ids_notes",
        tmp_path / "other_ids_20260101_030200",
    ):
        shutil.copytree(older_backups[0], path)
    (tmp_path / "ids_20261010_030200").mkdir()

    expired, run_at = [], at("2026-10-09 03:02")
    report_df = backup.back_up_tables(
        spark, {"ids": spark.range(5)}, tmp_path, run_at, on_expired=expired.append
    )
    assert collect_sorted_rows(report_df) == [("ids", "20261009_030200", 5, 5, True)]
    assert expired == [str(older_backups[1]), str(older_backups[0])] and all(
        path.exists() for path in older_backups
    )

    retention = json.loads((tmp_path / "retention.json").read_text())["ids"]
    assert len(retention["kept"]) == 7 and retention["expired"] == expired
    assert collect_sorted_rows(
        spark.read.parquet(retention["kept"][0])
    ) == collect_sorted_rows(spark.range(5))
    assert collect_sorted_rows(
        backup.back_up_tables(spark, {"ids": spark.range(5)}, tmp_path, run_at)
    ) == collect_sorted_rows(report_df)


def test_failed_or_unverified_backups_are_discarded(spark, tmp_path):
    nondeterministic_df = spark.range(5).selectExpr(
        "java_method('java.lang.System', 'nanoTime') AS moment"
    )
    assert (
        not backup.back_up_tables(
            spark, {"changing": nondeterministic_df}, tmp_path, NOON
        )
        .first()
        .verified
    )
    with pytest.raises(Exception, match="lost"):
        failing_df = spark.range(5).selectExpr(
            "IF(id = 4, raise_error('lost'), id) AS id"
        )
        backup.back_up_tables(
            spark, {"failing": failing_df}, tmp_path, NOON + timedelta(days=1)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["retention.json"]


def test_rerun_invalidates_modified_backup(spark, tmp_path):
    backup.back_up_tables(spark, {"ids": spark.range(5)}, tmp_path, NOON)
    spark.range(1).write.parquet(
        *backup.list_backups(spark, tmp_path, "ids"), mode="append"
    )
    assert collect_sorted_rows(
        backup.back_up_tables(spark, {"ids": spark.range(5)}, tmp_path, NOON)
    )[0][2:] == (5, 6, False)
    assert backup.list_backups(spark, tmp_path, "ids") == []


def test_restore_skips_invalid_backups_and_requires_valid_backup_per_dataset(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    backup_dir = tmp_path / "backups"

    def make_taxonomy_df(day):
        return create_local_df(spark, [("aus bus", f"Lark {day}")], schemas.NAME_LIST)

    for day in (1, 2, 3, 4):
        backup.back_up_tables(
            spark,
            {"taxonomy": make_taxonomy_df(day)},
            backup_dir,
            at(f"2026-10-0{day}"),
        )
    # Make the three latest backups invalid: modified, unreadable and incomplete.
    make_taxonomy_df(0).write.parquet(
        f"{backup_dir}/taxonomy_20261003_000000", mode="append"
    )
    for file in list_data_files(backup_dir / "taxonomy_20261004_000000"):
        file.write_bytes(b"spoiled")
    make_taxonomy_df(5).write.parquet(f"{backup_dir}/taxonomy_20261005_000000")
    mtimes_before = {file: file.stat().st_mtime_ns for file in backup_dir.rglob("*")}

    with pytest.raises(EmptySourceError, match="species_labels"):
        backup.restore_tables(warehouse, backup_dir, ["taxonomy", "species_labels"])
    assert not warehouse.bronze["taxonomy"].exists()

    assert backup.restore_tables(warehouse, backup_dir, ["taxonomy"]) == {
        "taxonomy": "20261002_000000"
    }
    assert collect_sorted_rows(warehouse.bronze["taxonomy"].read()) == [
        ("aus bus", "Lark 2")
    ]
    assert [
        row[2] for row in collect_sorted_rows(warehouse.report("skipped_backups"))
    ] == ["altered", "unreadable", "unfinished"]
    assert {
        file: file.stat().st_mtime_ns for file in backup_dir.rglob("*")
    } == mtimes_before
