"""Timestamped, verified full-table backups and recovery.

A backup is a plain Parquet directory named ``<dataset>_<timestamp>``. After it is verified against its source, a
verification marker with its row count and checksum is written. Backups without a marker are treated as incomplete,
and a backup is validated against its marker before any restore.
"""

import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larkhouse.errors import EmptySourceError
from larkhouse.functions.sql import literal, to_naive_utc
from larkhouse.jobs.build import build_models
from larkhouse.jobs.warehouse import Warehouse
from larkhouse.operators.frames import union_by_name
from larkhouse.operators.parity import check_parity, content_digest
from larkhouse.plans.retention import BACKUP_RETENTION_COUNT
from larkhouse.session import run_concurrently, map_concurrently
from larkhouse.sources import files
from larkhouse.sources.literals import create_local_df

log = logging.getLogger(__name__)

SOURCE_TABLES = ("detections", "raw_telemetry", "species_labels", "taxonomy")
VERIFICATION_MARKER = "_verified.json"

_REPORT_SCHEMA = "dataset string, stamp string, source_rows bigint, restored_rows bigint, verified boolean"


class BackupSelection(NamedTuple):
    """The timestamp of a dataset's latest valid backup, if any, and the ``faults`` of newer ones by timestamp."""

    stamp: str | None
    faults: dict[str, str]


def format_backup_timestamp(run_at: datetime) -> str:
    """Format a datetime as the UTC timestamp used in backup directory names."""
    return f"{to_naive_utc(run_at):%Y%m%d_%H%M%S}"


def back_up_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    run_at: datetime,
    keep: int = BACKUP_RETENTION_COUNT,
    on_expired: Callable[[str], object] | None = None,
) -> DataFrame:
    """Back up each table, compare the backup with its source, and report per ``dataset`` whether it was ``verified``.

    A backup gets its marker and final name only after verification; one that fails is deleted. The latest ``keep``
    backups of each dataset are then listed as kept in ``retention.json``, and the rest as expired. This job never
    deletes backups from earlier runs: ``on_expired`` is called with each expired path so that the operator can
    delete or archive it.
    """
    timestamp = format_backup_timestamp(run_at)
    results = map_concurrently(
        spark,
        tables,
        lambda name: _write_backup(tables[name], folder, f"{name}_{timestamp}"),
    )

    backups = {name: list_backups(spark, folder, name) for name in tables}
    retention = {
        name: {"kept": paths[:keep], "expired": paths[keep:]}
        for name, paths in backups.items()
    }
    files.write_note(spark, f"{folder}/retention.json", json.dumps(retention, indent=2))
    if on_expired:
        for paths_by_status in retention.values():
            for path in paths_by_status["expired"]:
                on_expired(path)

    return create_local_df(
        spark,
        [(name, timestamp, *result) for name, result in results.items()],
        _REPORT_SCHEMA,
    )


def list_backups(spark: SparkSession, folder: str, dataset: str) -> list[str]:
    """Return the paths of a dataset's backups that have a verification marker, newest first."""
    paths = (
        f"{folder}/{dataset}_{timestamp}"
        for timestamp in _list_backup_timestamps(spark, folder, dataset)
    )
    return [path for path in paths if _read_verification_marker(spark, path)]


def diagnose_backup(spark: SparkSession, path: str) -> str | None:
    """Validate a backup against its marker. Return ``unfinished``, ``unreadable``, ``altered``, or None if valid."""
    marker = _read_verification_marker(spark, path)
    if not marker:
        return "unfinished"
    try:
        digest = content_digest(
            spark.read.schema(StructType.fromJson(marker["columns"])).parquet(path)
        )
    except (PySparkException, Py4JJavaError) as exc:
        # A cluster failure must not trigger a fallback to an older backup.
        if "FAILED_READ_FILE" not in str(exc):
            raise
        return "unreadable"
    return None if digest == (marker["rows"], marker["checksum"]) else "altered"


def choose_backup(spark: SparkSession, folder: str, dataset: str) -> BackupSelection:
    """Select a dataset's latest valid backup, recording why any newer ones were skipped."""
    skip_reasons = {}
    for timestamp in _list_backup_timestamps(spark, folder, dataset):
        if not (reason := diagnose_backup(spark, f"{folder}/{dataset}_{timestamp}")):
            return BackupSelection(timestamp, skip_reasons)
        log.warning(
            "passing over the backup %s of %s, which is %s", timestamp, dataset, reason
        )
        skip_reasons[timestamp] = reason
    return BackupSelection(None, skip_reasons)


def restore_tables(
    warehouse: Warehouse, folder: str, datasets: Iterable[str]
) -> dict[str, str]:
    """Restore bronze tables from their latest valid backups and return the backup timestamp for each.

    Backups are not modified, and skipped ones are recorded in the ``skipped_backups`` report. If a dataset has no
    valid backup, ``EmptySourceError`` is raised before any table is overwritten.
    """
    spark = warehouse.spark
    backups = map_concurrently(spark, datasets, partial(choose_backup, spark, folder))
    skipped = [
        (name, *fault)
        for name, backup in backups.items()
        for fault in backup.faults.items()
    ]
    warehouse.record(
        "skipped_backups",
        create_local_df(spark, skipped, "dataset string, stamp string, reason string"),
    )
    if missing_datasets := [
        name for name, backup in backups.items() if not backup.stamp
    ]:
        raise EmptySourceError(
            f"{folder} holds no sound backup of {', '.join(missing_datasets)}"
        )

    def stage_restore(name: str) -> Callable[[], None]:
        table = warehouse.bronze[name]
        return table.draft(
            spark.read.schema(table.schema).parquet(
                f"{folder}/{name}_{backups[name].stamp}"
            )
        ).commit

    for commit in map_concurrently(spark, backups, stage_restore).values():
        commit()
    return {name: backup.stamp for name, backup in backups.items()}


def recover(
    warehouse: Warehouse,
    folder: str,
    as_of: datetime,
    names_df: DataFrame | None = None,
) -> dict[str, str]:
    """Restore bronze, fully rebuild silver and gold, and return the backup timestamp of each restored dataset.

    The manually maintained common name lookup is also restored, unless an external copy is passed as ``names_df``.
    """
    timestamps = restore_tables(
        warehouse, folder, warehouse.bronze if names_df is None else SOURCE_TABLES
    )
    if names_df is not None:
        warehouse.bronze["species_common_names"].replace(names_df)
    build_models(warehouse, warehouse.models(), as_of, full=True)
    return timestamps


def report_data_loss(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    timestamps: Mapping[str, str],
) -> DataFrame:
    """Report source, restored and lost row counts for each table in a recovery drill."""
    tables = warehouse.bronze | warehouse.tables

    def reconcile(name: str) -> DataFrame:
        parity = check_parity(
            sources[name], tables[name].read(), tables[name].partition, {}
        )
        return union_by_name(
            [parity.totals, parity.differences.select("surplus")]
        ).selectExpr(
            f"{literal(name)} AS table_name",
            f"string({literal(timestamps[name]) if name in timestamps else 'NULL'}) AS stamp",
            "sum(IF(is_first, row_count, 0)) AS source_rows",
            "sum(IF(NOT is_first, row_count, 0)) AS restored_rows",
            "sum(greatest(surplus, 0)) AS lost_rows",
        )

    return warehouse.record(
        "recovery",
        union_by_name(map_concurrently(warehouse.spark, sources, reconcile).values()),
    )


def _list_backup_timestamps(
    spark: SparkSession, folder: str, dataset: str
) -> list[str]:
    matches = map(
        re.compile(rf"{re.escape(dataset)}_(\d{{8}}_\d{{6}})").fullmatch,
        files.list_names(spark, folder),
    )
    return sorted((match[1] for match in matches if match), reverse=True)


def _read_verification_marker(spark: SparkSession, path: str) -> dict | None:
    try:
        return json.loads(files.read_small_file(spark, f"{path}/{VERIFICATION_MARKER}"))
    except ValueError:
        return None


def _write_backup(df: DataFrame, folder: str, name: str) -> tuple[int, int, bool]:
    spark, path = df.sparkSession, f"{folder}/{name}"
    if not files.exists(spark, path):
        with files.own_folder(spark, f"{folder}/unverified") as staging_dir:
            df.write.parquet(f"{staging_dir}/{name}")
            source_rows, restored_rows, verified = _verify_and_mark_backup(
                df, f"{staging_dir}/{name}"
            )
            if verified:
                files.rename(spark, f"{staging_dir}/{name}", path)
        return source_rows, restored_rows, verified
    # This is a rerun. Invalidate the existing backup's marker if the backup has since been corrupted.
    if failure_reason := diagnose_backup(spark, path):
        files.write_note(spark, f"{path}/{VERIFICATION_MARKER}", "")
    return (
        (df.count(), 0, False)
        if failure_reason == "unreadable"
        else _verify_and_mark_backup(df, path)
    )


def _verify_and_mark_backup(df: DataFrame, path: str) -> tuple[int, int, bool]:
    """Compare a backup with its source and write the verification marker if row counts and checksums match."""
    spark = df.sparkSession
    backup_df = spark.read.schema(df.schema).parquet(path)
    expected, actual = run_concurrently(
        spark, partial(content_digest, df), partial(content_digest, backup_df)
    )
    if actual == expected:
        marker = {
            "rows": actual[0],
            "checksum": actual[1],
            "columns": df.schema.jsonValue(),
        }
        files.write_note(spark, f"{path}/{VERIFICATION_MARKER}", json.dumps(marker))
    else:
        log.error("%s does not hold the rows of its source", path)
    return expected[0], actual[0], actual == expected
