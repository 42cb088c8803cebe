"""Subcommands of ``python -m larkhouse``. Parameters map to CLI arguments, and a returned DataFrame is printed."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from larkhouse import queries
from larkhouse.errors import ConfigurationError, VerificationFailure
from larkhouse.jobs import backup as backups_job
from larkhouse.jobs import bronze, change_export, cutover, drills, snapshots
from larkhouse.jobs import build as builds
from larkhouse.jobs import refresh as refreshes
from larkhouse.jobs.publish import publish_dashboard, publish_headline
from larkhouse.jobs.taxonomy import sync_taxonomy
from larkhouse.jobs.warehouse import Warehouse
from larkhouse.operators.frames import count_rows
from larkhouse.plans import audits
from larkhouse.plans.metrics import DETECTION_METRICS
from larkhouse.plans.models import Models
from larkhouse.rules import DEFAULT_RULES, Rules
from larkhouse.session import map_concurrently
from larkhouse.sources.inputs import Inputs
from larkhouse.sources.partitions import DEFAULT_LAYOUT, Layout
from larkhouse.sources.tables import export_parquet
from larkhouse.streaming.base import TableStream, read_inbox
from larkhouse.streaming.counts import ArrivalDelays, HourlyCounts, UniqueReadings
from larkhouse.streaming.gold import EnrichedDetections, FirstSightings
from larkhouse.streaming.ingest import SnapshotIngest
from larkhouse.streaming.replay import replay
from larkhouse.streaming.uptime import (
    DeviceSessions,
    HeartbeatAlerts,
    HubOutages,
    Watchdog,
)

STREAMS = {
    "ingest": SnapshotIngest,
    "dedupe": UniqueReadings,
    "enrich": EnrichedDetections,
    "sightings": FirstSightings,
    "counts": HourlyCounts,
    "delays": ArrivalDelays,
    "sessions": DeviceSessions,
    "heartbeats": HeartbeatAlerts,
    "outages": HubOutages,
}


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def create_stream(
    name: str,
    inputs: Inputs,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    layout: Layout = DEFAULT_LAYOUT,
) -> TableStream:
    """Create the named streaming job, reading any lookup tables it needs from ``inputs``."""
    job_kwargs = (
        {"names": Models(inputs).names} if name in ("enrich", "sightings") else {}
    )
    if name == "sightings":
        job_kwargs["clock"] = utc_now
    return STREAMS[name](
        inputs.spark, output_dir, rules=rules, layout=layout, **job_kwargs
    )


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in ``larkhouse.queries``, keyed by name."""
    module_names = (
        f"{queries.__name__}.{module.name}"
        for module in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }


def refresh(
    inputs: Inputs, warehouse: Warehouse, as_of: datetime, stop_on_failed_test: bool
) -> None:
    """Export the uploads, merge the input batch, rebuild silver and gold, and run the data tests."""
    settings = {
        "stop_on_failed_test": stop_on_failed_test,
        "rules": warehouse.rules,
        "layout": warehouse.layout,
    }
    refreshes.refresh(inputs.spark, inputs.folder, warehouse.folder, as_of, **settings)


def refresh_and_publish(
    inputs: Inputs,
    warehouse: Warehouse,
    output: str,
    as_of: datetime,
    start: date | None,
    end: date | None,
    stop_on_failed_test: bool,
) -> DataFrame:
    """Merge the input batch, update the devices that pass their data tests, and publish the dashboard."""
    settings = {"start": start, "end": end, "stop_on_failed_test": stop_on_failed_test}
    return refreshes.refresh_and_publish(inputs, warehouse, output, as_of, **settings)


def sync_uploads(
    inputs: Inputs, output: str, as_of: datetime, rules: Rules
) -> DataFrame:
    """Copy each expected device's latest database snapshots to a directory and show counts by sync status."""
    files = inputs["snapshot_files"]
    expected = inputs["expected_snapshots"]
    detections = snapshots.sync_detections(files, expected, output).selectExpr(
        "'detections' AS dataset", "*"
    )
    telemetry = snapshots.sync_telemetry(
        files, expected, output, as_of, rules.upload_age
    )
    sync_log = detections.unionByName(
        telemetry.selectExpr("'telemetry' AS dataset", "*"), allowMissingColumns=True
    )
    return (
        export_parquet(sync_log, output, "sync_log")
        .groupBy("dataset", "status")
        .count()
    )


def quarantine_uploads(inputs: Inputs, output: str) -> DataFrame:
    """List the uploads that are corrupt or have no tables, and show counts by status."""
    return (
        snapshots.quarantine_unsound(inputs["snapshot_files"], output)
        .groupBy("status")
        .count()
    )


def export_uploads(inputs: Inputs, output: str) -> DataFrame:
    """Export the tables in each device's latest database snapshots as Parquet."""
    return snapshots.export_newest(inputs["snapshot_files"], output)


def export_changes(inputs: Inputs, output: str) -> DataFrame:
    """Export inserts, updates and deletes from new device snapshots and show cumulative counts by change type."""
    return (
        change_export.export_changes(inputs["snapshot_files"], output)
        .groupBy("change_type")
        .count()
    )


def update_taxonomy(inputs: Inputs, output: str) -> DataFrame:
    """Write the taxonomy service's latest valid response as a CSV name lookup table."""
    return sync_taxonomy(inputs["taxonomy_payloads"], output)


def load_names(warehouse: Warehouse, name_list: str, csv: str) -> DataFrame:
    """Overwrite a name lookup table from a CSV file or directory."""
    return bronze.load_name_list(warehouse, name_list, csv)


def load_bronze(inputs: Inputs, warehouse: Warehouse, test_mode: bool) -> DataFrame:
    """Merge both exports into bronze, subject to the size check, and overwrite the lookup tables."""
    return bronze.load_bronze(warehouse, bronze.read_delivery(inputs), test_mode)


def merge_detections(inputs: Inputs, warehouse: Warehouse, run_no: int) -> DataFrame:
    """Merge the detections export under a run number and show change and write metrics for each run."""
    return bronze.merge_and_record(
        warehouse, "detections", inputs.checked("detections_export"), run_no
    )


def compact(warehouse: Warehouse) -> None:
    """Compact partitions fragmented by many small loads."""
    map_concurrently(
        warehouse.spark, warehouse.tables, lambda name: warehouse.tables[name].compact()
    )


def reload_bronze(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite all bronze tables with the input batch."""
    return bronze.reload_bronze(warehouse, bronze.read_delivery(inputs))


def upsert_detections(inputs: Inputs, warehouse: Warehouse) -> None:
    """Upsert the detections that arrived since the last load, without deleting any rows."""
    bronze.upsert_arrivals(warehouse, inputs.checked("detections_export"))


def build(warehouse: Warehouse, as_of: datetime, full: bool) -> None:
    """Rebuild silver and gold from the stored bronze tables."""
    builds.build_models(warehouse, warehouse.models(), as_of, full)


def build_gated(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Rebuild silver and gold from only the devices that pass every data test."""
    return builds.build_gated(warehouse, warehouse.models(), as_of)


def build_from_files(inputs: Inputs, warehouse: Warehouse, as_of: datetime) -> None:
    """Build silver and gold directly from the uploaded device databases, bypassing bronze."""
    builds.build_from_files(warehouse, inputs, as_of)


def build_from_copies(copies: str, warehouse: Warehouse, as_of: datetime) -> None:
    """Build silver and gold from a directory of database files, using the lookup tables stored by load-names."""
    tables = {name: table.read() for name, table in warehouse.bronze.items()}
    tables["snapshot_files"] = snapshots.synced_copies(warehouse.spark, copies)
    builds.build_from_files(warehouse, tables, as_of)


def check_data(warehouse: Warehouse, as_of: datetime) -> None:
    """Run the data tests on the stored tables and fail if any test fails."""
    results = builds.stored_test_results(warehouse, warehouse.models(), as_of)
    builds.record_test_results(warehouse, results, stop_on_failure=True)


def check_drift(warehouse: Warehouse) -> DataFrame:
    """Measure incremental drift in the stored enriched table to decide whether it needs a full rebuild."""
    drift = audits.find_incremental_drift(
        warehouse.enriched.read(), warehouse.models().enriched
    )
    return warehouse.record("drift", drift).groupBy("drift").count()


def check_rerun(warehouse: Warehouse, as_of: datetime, output: str) -> DataFrame:
    """Build all models in isolation and verify that an incremental rerun is idempotent."""
    return drills.verify_incremental_rerun(
        warehouse.spark, warehouse.models(), as_of, output
    )


def check_parity(warehouse: Warehouse, rebuilt: str, output: str) -> DataFrame:
    """Compare the gold tables with those of another build, and fail if any row differs."""
    totals = cutover.compare_builds(
        warehouse, Warehouse(warehouse.spark, rebuilt), output
    ).filter("device_id IS NULL")
    if mismatched_tables := [
        row.table_name for row in totals.filter("NOT in_parity").collect()
    ]:
        raise VerificationFailure(
            f"the builds differ in {', '.join(mismatched_tables)}; see {output}"
        )
    return totals


def publish(
    warehouse: Warehouse, output: str, start: date | None, end: date | None
) -> DataFrame:
    """Publish the dashboard's extracts and panels together."""
    gold_dfs = (
        table.required().read()
        for table in (warehouse.facts, warehouse.enriched, warehouse.alerts)
    )
    return publish_dashboard(*gold_dfs, output, start, end)


def status(warehouse: Warehouse, output: str) -> DataFrame:
    """Publish the status page metrics."""
    facts = warehouse.facts.read()
    readings = warehouse.silver_telemetry.read()
    return publish_headline(facts, readings, output, warehouse.rules.zone_label)


def backup(warehouse: Warehouse, output: str, as_of: datetime) -> DataFrame:
    """Create timestamped backups of the bronze tables and fail if any cannot be verified."""
    report = backups_job.back_up_tables(
        warehouse.spark, warehouse.models().bronze, output, as_of
    )
    if failed_datasets := [
        row.dataset for row in report.filter("NOT verified").collect()
    ]:
        raise VerificationFailure(f"no verified backup of {', '.join(failed_datasets)}")
    return report


def restore_bronze(warehouse: Warehouse, backups: str) -> DataFrame:
    """Restore the bronze tables from their latest valid backups."""
    restored_tables = backups_job.restore_tables(warehouse, backups, warehouse.bronze)
    return count_rows({name: warehouse.bronze[name].read() for name in restored_tables})


def recover(warehouse: Warehouse, backups: str, as_of: datetime) -> DataFrame:
    """Restore bronze from its latest valid backups and fully rebuild silver and gold."""
    backups_job.recover(warehouse, backups, as_of)
    return count_rows({name: table.read() for name, table in warehouse.tables.items()})


def metrics(
    warehouse: Warehouse,
    by: list[str],
    measures: list[str] | None,
    where: str | None,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Query the metrics layer for measures grouped by the given dimensions."""
    return DETECTION_METRICS.query(
        warehouse.between(warehouse.enriched, start, end), by, measures, where
    )


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL over the stored tables, which have names like gold_detection_facts."""
    warehouse.register_views()
    return warehouse.spark.sql(statement)


def stream(
    inputs: Inputs,
    output: str,
    job: str,
    rules: Rules,
    layout: Layout,
    backfill: bool,
    every: timedelta | None,
    max_bytes: int,
) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive under OUTPUT/inbox."""
    runner = create_stream(job, inputs, output, rules, layout)
    if backfill:
        replay(runner, inputs)
    sources = (
        read_inbox(inputs.spark, runner.inbox, name, max_bytes)
        for name in runner.inputs
    )
    streaming_query = runner.start(*sources, every=every)
    if isinstance(runner, Watchdog):
        runner.watch(streaming_query, utc_now)
    streaming_query.awaitTermination()
    return runner.result()


def query(inputs: Inputs, name: str, as_of: datetime, save_to: str | None) -> DataFrame:
    """Run a named query from larkhouse.queries on an input directory."""
    funcs = discover_queries()
    if name not in funcs:
        raise ConfigurationError(
            f"there is no query {name}; choose one of {', '.join(sorted(funcs))}"
        )
    options = {"as_of": as_of, "report_folder": save_to}
    params = inspect.signature(funcs[name]).parameters
    result = funcs[name](
        inputs.spark,
        inputs.folder,
        **{key: options[key] for key in options.keys() & params},
    )
    return export_parquet(result, save_to, name) if save_to else result


COMMANDS = (
    refresh,
    refresh_and_publish,
    sync_uploads,
    quarantine_uploads,
    export_uploads,
    export_changes,
    update_taxonomy,
    load_names,
    load_bronze,
    merge_detections,
    compact,
    reload_bronze,
    upsert_detections,
    build,
    build_gated,
    build_from_files,
    build_from_copies,
    check_data,
    check_drift,
    check_rerun,
    check_parity,
    publish,
    status,
    backup,
    restore_bronze,
    recover,
    metrics,
    sql,
    stream,
    query,
)
