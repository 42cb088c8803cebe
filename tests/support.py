"""Test helpers for starting Spark, building small inputs and comparing results."""

import math
import sqlite3
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from larkhouse.operators import lookups
from larkhouse.session import build_session
from larkhouse.sources.inputs import INPUT_SCHEMAS

Rows = DataFrame | duckdb.DuckDBPyRelation | Iterable[Sequence]

DETECTIONS_DDL = """detections (id INTEGER PRIMARY KEY, detected_at INTEGER, label_id INTEGER, confidence REAL,
    latitude REAL, longitude REAL, clip_name TEXT, processing_time_ms INTEGER, unlikely INTEGER)"""
LABELS_DDL = "labels (id INTEGER PRIMARY KEY, scientific_name TEXT)"
TELEMETRY_DDL = "raw_telemetry (recorded_at TEXT, temperature_c REAL, humidity_pct REAL, pressure_hpa REAL)"


def start_spark(scratch_dir: Path) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": f"{scratch_dir}/shared",
        "spark.sql.warehouse.dir": f"{scratch_dir}/catalog",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        "spark.driver.memory": "5g",
        # The tests run thousands of tiny jobs, which do not benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Allow two attempts per task so test_retries.py can simulate cluster task failures.
    return build_session("local[*, 2]", settings)


@contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins to exercise the query plans used for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with patch.object(lookups, "BROADCAST_LIMIT_BYTES", -1):
        yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def to_epoch_seconds(timestamp: str) -> int:
    return int(at(timestamp).replace(tzinfo=UTC).timestamp())


def make_detection(
    detection_id: int,
    event_time: str | None,
    device: int = 1,
    received: str = "2026-11-01",
    **overrides: object,
) -> tuple:
    """Build a bronze detection row with valid defaults, replacing any columns given in ``overrides``."""
    defaults = {
        "label_id": 1,
        "confidence": 0.9,
        "clip_name": f"{detection_id}.wav",
        "processing_time_ms": 100,
        "unlikely": 0,
    }
    fields = {
        "id": detection_id,
        "device_id": device,
        "detected_at": event_time and to_epoch_seconds(event_time),
        "received_at": at(received),
    }
    return tuple(
        (defaults | fields | overrides).get(name)
        for name in INPUT_SCHEMAS["detections"].names
    )


def make_reading(
    recorded_at: str | None,
    temperature_c: float | None = 20.0,
    device: int = 1,
    received: str = "2026-11-01",
) -> tuple:
    return device, recorded_at, temperature_c, 50.0, 1000.0, at(received)


def make_sqlite_database(tables: dict[str, Sequence[Sequence]]) -> bytes:
    """Return a serialized SQLite database with the given rows for each table definition."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("PRAGMA user_version = 1")
        for ddl, rows in tables.items():
            connection.execute(f"CREATE TABLE {ddl}")
            for row in rows:
                connection.execute(
                    f"INSERT INTO {ddl.split()[0]} VALUES ({', '.join('?' * len(row))})",
                    row,
                )
        connection.commit()
        return connection.serialize()


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_inputs(input_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each input table to ``input_dir`` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def load_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a copy of each input table."""
    connection = duckdb.connect(config={"threads": 2})
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create(name)
    return connection


def collect_sorted_rows(result: Rows) -> list[tuple]:
    """Collect all rows in a deterministic order, with nulls last."""
    if isinstance(result, DataFrame):
        result = zip(
            *(column.to_pylist() for column in result.toArrow().columns), strict=True
        )
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.fetchall()

    def sort_key(value: object) -> tuple:
        return (
            (1, 0)
            if value is None
            else (0, float(f"{value:.9g}") if isinstance(value, float) else value)
        )

    return sorted(
        map(tuple, result), key=lambda row: [sort_key(value) for value in row]
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order. Doubles use a tolerance because summation order is nondeterministic."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)

    def values_match(left: object, right: object) -> bool:
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return left == right or (
            both_doubles and math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
        )

    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row} where {expected_row} was expected"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows where {len(expected_rows)} were expected"


def list_data_files(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}
