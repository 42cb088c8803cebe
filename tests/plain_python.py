"""Naive reference implementations for results that SQL alone cannot express. Each takes a ``load_duckdb`` connection."""

import sqlite3
import tempfile
import zlib
from collections import Counter
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from duckdb import DuckDBPyConnection as Duck
from larkhouse.queries.loads import (
    MERGE_REPORT_SQL,
    MERGED_DETECTIONS_SQL,
    MERGED_READINGS_SQL,
)
from larkhouse.queries.models import (
    DETECTION_FACTS_SQL,
    ENRICHED_DETECTIONS_SQL,
    INCREMENTAL_RUN_SQL,
    NEW_SPECIES_ALERTS_SQL,
)
from tests.support import (
    DETECTIONS_DDL,
    LABELS_DDL,
    TELEMETRY_DDL,
    make_arrow_table,
    at,
    make_sqlite_database,
)

_TABLES = {"detections": ("detections", "labels"), "telemetry": ("raw_telemetry",)}


def _read_sqlite_tables(
    content: bytes,
) -> dict[str, tuple[dict[str, str], list[dict]]] | None:
    """Read each table's column types and rows from an on-disk copy. Return None if the database is corrupt."""
    with tempfile.TemporaryDirectory() as temp_dir:
        path = Path(temp_dir, "upload.db")
        path.write_bytes(content)
        with closing(sqlite3.connect(path)) as conn:
            try:
                if len(content) % 512 or conn.execute(
                    "PRAGMA integrity_check"
                ).fetchall() != [("ok",)]:
                    return None
            except sqlite3.DatabaseError:
                return None
            tables = {}
            for (name,) in conn.execute(
                "SELECT name FROM sqlite_master WHERE type = 'table'"
            ).fetchall():
                schema = {
                    column[1].lower(): column[2].upper()
                    for column in conn.execute(f"PRAGMA table_info({name})")
                }
                rows = conn.execute(f"SELECT * FROM {name}")
                tables[name] = schema, [
                    dict(zip(schema, row, strict=True)) for row in rows
                ]
            return tables


_DECLARED_TABLES = _read_sqlite_tables(
    make_sqlite_database(dict.fromkeys((DETECTIONS_DDL, LABELS_DDL, TELEMETRY_DDL), ()))
)


@dataclass
class Upload:
    upload_id: int
    device_id: int
    dataset: str
    modified_at: datetime
    content: bytes

    def __post_init__(self) -> None:
        tables = _read_sqlite_tables(self.content)
        self.status = "corrupt" if tables is None else "ok" if tables else "no_tables"
        self.tables = tables or {}

    def rows(self, table: str) -> Iterator[tuple]:
        for row in self.tables[table][1]:
            values = (
                (row.get(name), dtype)
                for name, dtype in _DECLARED_TABLES[table][0].items()
            )
            yield tuple(
                None if dtype != "TEXT" and isinstance(value, str) else value
                for value, dtype in values
            )


def uploads(db: Duck) -> list[Upload]:
    return [
        Upload(*row)
        for row in db.sql("FROM snapshot_files ORDER BY upload_id").fetchall()
    ]


def newest(all_uploads: list[Upload], dataset: str) -> dict[int, Upload]:
    sorted_uploads = sorted(
        all_uploads, key=lambda upload: (upload.modified_at, upload.upload_id)
    )
    return {
        upload.device_id: upload
        for upload in sorted_uploads
        if upload.dataset == dataset
    }


def _get_latest_valid_uploads(db: Duck, dataset: str) -> list[Upload]:
    return list(
        newest(
            [
                upload
                for upload in uploads(db)
                if set(_TABLES[dataset]) <= set(upload.tables)
            ],
            dataset,
        ).values()
    )


def snapshot_integrity_check(db: Duck) -> Iterator[tuple]:
    for upload in uploads(db):
        table_count = None if upload.status == "corrupt" else len(upload.tables)
        yield upload.upload_id, upload.device_id, upload.dataset, len(
            upload.content
        ), upload.status, table_count


def snapshot_schema_drift(db: Duck) -> Iterator[tuple]:
    for upload in uploads(db):
        table = _TABLES.get(upload.dataset, [None])[0]
        if table in upload.tables:
            expected = _DECLARED_TABLES[table][0]
            actual = upload.tables[table][0]
            for name in expected | actual:
                if expected.get(name) != actual.get(name):
                    drift = (
                        "added"
                        if name not in expected
                        else "missing" if name not in actual else "type_changed"
                    )
                    yield upload.upload_id, upload.device_id, name, drift, expected.get(
                        name
                    ), actual.get(name)


def scan_detection_files(db: Duck) -> Iterator[tuple]:
    for upload in _get_latest_valid_uploads(db, "detections"):
        label_names = dict(upload.rows("labels"))
        yield from (
            (upload.device_id, upload.upload_id, *row, label_names.get(row[2]))
            for row in upload.rows("detections")
        )


def unit_label_mismatches(db: Duck) -> Iterator[tuple]:
    hub_names = dict(db.table("species_labels").fetchall())
    for (device_id, label_id, unit_label), count in Counter(
        (row[0], row[4], row[-1]) for row in scan_detection_files(db)
    ).items():
        if (
            len(
                {
                    name and name.lower().strip(" ")
                    for name in (unit_label, hub_names.get(label_id))
                }
            )
            > 1
        ):
            yield device_id, label_id, unit_label, hub_names.get(label_id), count


def scan_telemetry_files(db: Duck) -> Iterator[tuple]:
    for upload in _get_latest_valid_uploads(db, "telemetry"):
        yield from (
            (upload.device_id, upload.upload_id, *row)
            for row in upload.rows("raw_telemetry")
        )


def sync_telemetry_snapshots(db: Duck) -> Iterator[tuple]:
    latest_uploads = newest(uploads(db), "telemetry")
    for (device_id,) in db.sql(
        "SELECT DISTINCT device_id FROM expected_snapshots WHERE dataset = 'telemetry'"
    ).fetchall():
        if upload := latest_uploads.get(device_id):
            status = (
                "stale"
                if upload.modified_at < at("2026-11-02 23:45")
                else upload.status.replace("ok", "synced")
            )
            yield device_id, status, upload.upload_id, len(upload.content)
        else:
            yield device_id, "missing", None, None


def export_snapshot_tables(db: Duck) -> Iterator[tuple]:
    for dataset, tables in _TABLES.items():
        for upload in newest(uploads(db), dataset).values():
            for table in tables:
                outcome = (
                    ("exported", len(upload.tables[table][1]))
                    if table in upload.tables
                    else ("failed", None)
                )
                yield upload.device_id, table, upload.upload_id, *outcome


def _iter_applied_uploads(db: Duck) -> Iterator[tuple[Upload, list[tuple]]]:
    state_by_device = {}
    for upload in uploads(db):
        if upload.dataset == "detections" and "detections" in upload.tables:
            last_modified_at, old_rows = state_by_device.get(
                upload.device_id, (datetime.min, [])
            )
            rows = list(upload.rows("detections"))
            if (
                upload.modified_at > last_modified_at
                and rows
                and 10 * len(rows) >= 9 * len(old_rows)
            ):
                state_by_device[upload.device_id] = upload.modified_at, rows
                yield upload, rows


def stream_snapshot_ingest(db: Duck) -> list[tuple]:
    rows_by_device = {
        upload.device_id: rows for upload, rows in _iter_applied_uploads(db)
    }
    return [
        (device_id, *row) for device_id, rows in rows_by_device.items() for row in rows
    ]


def incremental_export(db: Duck) -> Iterator[tuple]:
    state_by_device = {}
    for upload, rows in _iter_applied_uploads(db):
        (previous_upload_id, old_rows), new_rows = state_by_device.get(
            upload.device_id, (None, {})
        ), {row[0]: row for row in rows}
        for key, row in (old_rows | new_rows).items():
            if old_rows.get(key) != new_rows.get(key):
                change_type = (
                    "insert"
                    if key not in old_rows
                    else "delete" if key not in new_rows else "update"
                )
                yield upload.device_id, upload.upload_id, previous_upload_id, change_type, *row
        state_by_device[upload.device_id] = upload.upload_id, new_rows


def _insert_rows(db: Duck, name: str, rows: list[tuple]) -> None:
    db.from_arrow(make_arrow_table(name, rows)).insert_into(name)


def _replace_table(db: Duck, name: str, query: str) -> None:
    db.execute(f"CREATE OR REPLACE TABLE {name} AS {query}")


def files_to_gold_build(db: Duck) -> list[tuple]:
    db.execute(
        "DELETE FROM detections; DELETE FROM raw_telemetry; DELETE FROM species_labels"
    )
    indexed_rows = list(enumerate(scan_detection_files(db)))
    _insert_rows(
        db, "species_labels", [(label_id, row[-1]) for label_id, row in indexed_rows]
    )
    _insert_rows(
        db,
        "detections",
        [
            (row[2], row[0], row[3], label_id, *row[5:-1], None)
            for label_id, row in indexed_rows
        ],
    )
    _insert_rows(
        db,
        "raw_telemetry",
        [(row[0], *row[2:], None) for row in scan_telemetry_files(db)],
    )
    return db.sql(ENRICHED_DETECTIONS_SQL).fetchall()


def scheduled_refresh(db: Duck) -> list[tuple]:
    _replace_table(db, "target", ENRICHED_DETECTIONS_SQL)
    for upload in _get_latest_valid_uploads(db, "detections"):
        rows = [
            (row[0], upload.device_id, *row[1:], upload.modified_at)
            for row in upload.rows("detections")
        ]
        _insert_rows(db, "detections_export", rows)
    for upload in _get_latest_valid_uploads(db, "telemetry"):
        _insert_rows(
            db,
            "telemetry_export",
            [
                (upload.device_id, *row, upload.modified_at)
                for row in upload.rows("raw_telemetry")
            ],
        )
    _merge_and_rebuild(db)
    return db.sql(INCREMENTAL_RUN_SQL).fetchall()


def _merge_and_rebuild(db: Duck) -> None:
    _replace_table(db, "detections", MERGED_DETECTIONS_SQL)
    _replace_table(db, "raw_telemetry", MERGED_READINGS_SQL)
    _replace_table(db, "rebuilt", ENRICHED_DETECTIONS_SQL)


def warehouse_parity(db: Duck) -> Iterator[tuple]:
    queries = {
        "gold_detection_facts": DETECTION_FACTS_SQL,
        "gold_enriched_detections": INCREMENTAL_RUN_SQL,
        "gold_new_species_alerts": NEW_SPECIES_ALERTS_SQL.replace(
            "2026-10-31 18:00", "2026-11-01 18:00"
        ),
    }

    def refresh_gold_tables() -> dict[str, list[tuple]]:
        _replace_table(db, "target", ENRICHED_DETECTIONS_SQL)
        _merge_and_rebuild(db)
        return {name: db.sql(query).fetchall() for name, query in queries.items()}

    live = refresh_gold_tables()
    db.execute("DELETE FROM detections; DELETE FROM raw_telemetry")
    for name, rebuilt in refresh_gold_tables().items():
        for device_id in {None, *(row[1] for row in live[name] + rebuilt)}:
            live_rows, rebuilt_rows = (
                [row for row in rows if device_id in (None, row[1])]
                for rows in (live[name], rebuilt)
            )
            sums = [
                cast(sum(row[i] for row in rows))
                for i, cast in ((0, int), (5, float))
                for rows in (live_rows, rebuilt_rows)
            ]
            unmatched_counts = (Counter(live_rows) - Counter(rebuilt_rows)).total(), (
                Counter(rebuilt_rows) - Counter(live_rows)
            ).total()
            yield name, device_id, len(live_rows), len(
                rebuilt_rows
            ), *sums, *unmatched_counts, unmatched_counts == (0, 0)


def merge_counts(db: Duck) -> Iterator[tuple]:
    _replace_table(db, "history", "FROM detections")
    _replace_table(db, "delivered", "FROM detections_export")
    cutoffs = (at("2026-11-01 00:07") + timedelta(hours=3 * run) for run in range(8))
    initial_query, *history_queries = (
        f"FROM history WHERE received_at <= '{cutoff}'" for cutoff in cutoffs
    )
    _replace_table(db, "detections", initial_query)
    for run_no, snapshot_query in enumerate(
        [*history_queries, "FROM history", "FROM delivered", "FROM delivered"], start=1
    ):
        _replace_table(db, "detections_export", snapshot_query)
        report = db.sql(MERGE_REPORT_SQL).filter("table_name = 'detections'")
        yield run_no, *report.sum("inserted, updated, deleted, rows_after").fetchall()[
            0
        ]
        _replace_table(db, "detections", MERGED_DETECTIONS_SQL)


def incremental_replay(db: Duck) -> Iterator[tuple]:
    _replace_table(db, "all_detections", "FROM detections")
    _replace_table(db, "all_readings", "FROM raw_telemetry")
    _replace_table(db, "target", f"FROM ({ENRICHED_DETECTIONS_SQL}) LIMIT 0")
    before = {}
    for run_at in (at("2026-10-26") + timedelta(days=days) for days in range(8)):
        _replace_table(
            db, "detections", f"FROM all_detections WHERE received_at <= '{run_at}'"
        )
        _replace_table(
            db, "raw_telemetry", f"FROM all_readings WHERE received_at <= '{run_at}'"
        )
        _replace_table(db, "rebuilt", ENRICHED_DETECTIONS_SQL)
        _replace_table(db, "target", INCREMENTAL_RUN_SQL)
        after = {row[0]: row[-3:] for row in db.sql("FROM target").fetchall()}
        updated_count = sum(after[key] != values for key, values in before.items())
        yield run_at, len(after) - len(before), updated_count, sum(
            values[0] is None for values in after.values()
        ), len(after)
        before = after


def double_text(value: float | None) -> str:
    if value is None:
        return ""
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else f'{mantissa}.0'}E{int(exponent)}"


def _fingerprint(rows: list[tuple]) -> tuple[int, int]:
    serialized_rows = (
        "|".join([str(row[0]), str(row[2]), *map(double_text, row[-3:])])
        for row in rows
    )
    return len(rows), sum(zlib.crc32(text.encode()) for text in serialized_rows)


def table_fingerprint(db: Duck) -> list[tuple]:
    return [_fingerprint(db.sql(ENRICHED_DETECTIONS_SQL).fetchall())]


def isolated_rerun_check(db: Duck) -> list[tuple]:
    return [
        (run, *fingerprint)
        for fingerprint in table_fingerprint(db)
        for run in ("first", "rerun")
    ]
