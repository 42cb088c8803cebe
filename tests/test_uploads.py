"""Tests for decoding, copying, quarantining and exporting database files uploaded by devices."""

import sqlite3
from datetime import timedelta
from random import Random

import pytest

from larkhouse import schemas
from larkhouse.jobs.change_export import export_changes
from larkhouse.sources.inputs import Inputs
from larkhouse.sources.literals import create_local_df
from larkhouse.sources.tables import Table, read_table
from tests import plain_python
from tests.support import (
    TELEMETRY_DDL,
    assert_same_rows,
    at,
    make_sqlite_database,
    load_duckdb,
)

NOW = at("2026-11-03")
MAX_AGE = timedelta(minutes=15)


def telemetry(*temperatures):
    return make_sqlite_database(
        {
            TELEMETRY_DDL: [
                ("2026-11-02T00:00:00Z", celsius, 50, 1000) for celsius in temperatures
            ]
        }
    )


def make_uploads(spark, *contents, dataset="telemetry", taken_at=NOW):
    """Build a DataFrame with one upload per device, assigning device IDs sequentially from 0."""
    rows = [
        (device_id, device_id, dataset, taken_at, content)
        for device_id, content in enumerate(contents)
    ]
    return create_local_df(spark, rows, schemas.UPLOADS)


def copies(directory):
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def test_uploads_are_decoded_in_small_batches(spark, sample):
    files_df = Inputs(spark, sample)["snapshot_files"].select("upload_id")
    row_count = len(files_df.collect())
    scan = files_df._jdf.queryExecution().executedPlan().child()
    assert (
        files_df.sparkSession is spark
        and scan.metrics().apply("numInputBatches").value() >= row_count / 64 > 1
    )


def test_changes_are_exported_exactly_once_despite_crash_and_missing_old_files(
    spark, awkward, tmp_path, monkeypatch
):
    files_df = Inputs(spark, awkward)["snapshot_files"]
    export_changes(files_df.filter("upload_id <= 15"), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *_: 1 / 0)
        export_changes(files_df.filter("upload_id <= 35"), tmp_path)
    export_changes(files_df.filter("upload_id > 15"), tmp_path)
    with load_duckdb(awkward) as db:
        assert_same_rows(
            export_changes(files_df, tmp_path), plain_python.incremental_export(db)
        )
