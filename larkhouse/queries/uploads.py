"""Queries over the database snapshots uploaded by portable devices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larkhouse.jobs import snapshots
from larkhouse.jobs.change_export import export_changes
from larkhouse.plans import uploads
from larkhouse.queries.common import LAST_DELIVERY, open_inputs
from larkhouse.rules import DEFAULT_RULES
from larkhouse.sources.scratch import new_scratch_path


def scan_detection_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detections in each device's latest usable snapshot, with label names from the same file."""
    return uploads.scan_detections(open_inputs(spark, folder)["snapshot_files"])


def scan_telemetry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings in each device's latest usable snapshot."""
    return uploads.scan_telemetry(open_inputs(spark, folder)["snapshot_files"])


def snapshot_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each upload is valid, has no tables or is corrupt. Add invalid ones to a quarantine list."""
    return snapshots.quarantine_unsound(
        open_inputs(spark, folder)["snapshot_files"], new_scratch_path(spark, "uploads")
    )


def snapshot_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns that differ between each upload's main table and its bronze table."""
    return uploads.check_schema_drift(open_inputs(spark, folder)["snapshot_files"])


def snapshot_age_check(
    spark: SparkSession, folder: str, as_of: datetime = LAST_DELIVERY
) -> DataFrame:
    """Classify each expected upload as fresh, stale or missing."""
    inputs = open_inputs(spark, folder)
    uploads_df = inputs["snapshot_files"]
    expected_df = inputs["expected_snapshots"]
    return uploads.check_snapshot_age(
        uploads_df, expected_df, as_of, DEFAULT_RULES.upload_age
    ).drop("upload_id")


SNAPSHOT_AGES_SQL = """
SELECT device_id, dataset, last_modified, date_sub('second', last_modified, TIMESTAMP '2026-11-03') AS age_seconds,
       CASE WHEN last_modified IS NULL THEN 'missing' WHEN last_modified < '2026-11-02 23:45' THEN 'stale'
            ELSE 'fresh' END AS status
FROM (SELECT DISTINCT * FROM expected_snapshots)
LEFT JOIN (SELECT device_id, dataset, max(modified_at) AS last_modified FROM snapshot_files GROUP BY ALL)
    USING (device_id, dataset)"""


def sync_detection_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Copy each expected device's latest detections snapshot to a bronze folder, and log what was copied."""
    inputs = open_inputs(spark, folder)
    uploads_df = inputs["snapshot_files"]
    expected_df = inputs["expected_snapshots"]
    return snapshots.sync_detections(
        uploads_df, expected_df, new_scratch_path(spark, "copies")
    )


SYNCED_DETECTIONS_SQL = """
SELECT DISTINCT ON (device_id) device_id, if(upload_id IS NULL, 'missing', 'synced') AS status,
       upload_id, modified_at, octet_length(content) AS size_bytes
FROM expected_snapshots LEFT JOIN snapshot_files USING (device_id, dataset)
WHERE dataset = 'detections' ORDER BY modified_at DESC, upload_id DESC"""


def sync_telemetry_snapshots(
    spark: SparkSession, folder: str, as_of: datetime = LAST_DELIVERY
) -> DataFrame:
    """Copy each expected device's latest telemetry snapshot if fresh and valid, or report why it was skipped."""
    inputs = open_inputs(spark, folder)
    uploads_df = inputs["snapshot_files"]
    expected_df = inputs["expected_snapshots"]
    return snapshots.sync_telemetry(
        uploads_df,
        expected_df,
        new_scratch_path(spark, "copies"),
        as_of,
        DEFAULT_RULES.upload_age,
    )


def export_snapshot_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the tables in each device's latest snapshots to Parquet, and read them back to count the rows."""
    return snapshots.export_newest(
        open_inputs(spark, folder)["snapshot_files"], new_scratch_path(spark, "exports")
    )


def incremental_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export detection inserts, updates and deletes between each device's successive snapshots, and read them back."""
    return export_changes(
        open_inputs(spark, folder)["snapshot_files"], new_scratch_path(spark, "exports")
    )


def unit_label_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detected labels whose names differ between a device's database and the hub's label table."""
    inputs = open_inputs(spark, folder)
    return uploads.label_mismatches(inputs["snapshot_files"], inputs["species_labels"])
