"""Delivery validation and bronze loads. Loads start from a copy of the input folder's bronze tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from larkhouse.functions.sql import literal
from larkhouse.jobs import bronze
from larkhouse.jobs.warehouse import Warehouse
from larkhouse.operators import merge
from larkhouse.operators.dedupe import dedupe_and_count
from larkhouse.operators.frames import union_by_name
from larkhouse.queries.common import create_warehouse, open_inputs
from larkhouse.schemas import DETECTION_KEY
from larkhouse.session import run_concurrently
from larkhouse.sources.scratch import scratch_scope

_DELIVERY_TABLES = (*bronze.EXPORTS, "species_labels", "taxonomy")


def dedupe_detection_export(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the detections export to the latest received row per key, with each key's row count in ``copies``."""
    export_df = open_inputs(spark, folder)["detections_export"]
    return dedupe_and_count(export_df, DETECTION_KEY.columns, newest="received_at")


DEDUPED_DETECTIONS_SQL = """
SELECT *, count(*) OVER (PARTITION BY device_id, id) AS copies FROM detections_export
QUALIFY row_number() OVER (PARTITION BY device_id, id ORDER BY received_at DESC, detected_at, label_id, confidence,
                           latitude, longitude, clip_name, processing_time_ms, unlikely) = 1"""

DEDUPED_READINGS_SQL = """
SELECT DISTINCT ON (device_id, recorded_at) * FROM telemetry_export
ORDER BY received_at DESC, temperature_c, humidity_pct, pressure_hpa"""


def snapshot_size_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Check per table and device whether the delivered snapshot has enough rows to merge."""
    inputs = open_inputs(spark, folder)

    def check_table(table_name: str) -> DataFrame:
        sizes_df = merge.check_snapshot_size(
            inputs[table_name],
            inputs[bronze.EXPORTS[table_name]],
            bronze.MERGE_KEYS[table_name],
        )
        return sizes_df.selectExpr(f"'{table_name}' AS table_name", "*")

    return union_by_name(map(check_table, bronze.EXPORTS))


SIZE_GUARD_SQL = f"""
WITH stored AS (SELECT 'detections' AS table_name, device_id, count(*) AS n FROM detections GROUP BY ALL
                UNION ALL SELECT 'raw_telemetry', device_id, count(*) FROM raw_telemetry GROUP BY ALL),
     sent AS (SELECT 'detections' AS table_name, device_id, count(DISTINCT id) AS n FROM detections_export GROUP BY ALL
              UNION ALL SELECT 'raw_telemetry', device_id, count(*) FROM ({DEDUPED_READINGS_SQL}) GROUP BY ALL)
SELECT table_name, device_id, coalesce(sent.n, 0) AS source_rows, coalesce(stored.n, 0) AS rows_before,
       CASE WHEN sent.n IS NULL THEN 'not_delivered' WHEN sent.n < 0.9 * stored.n THEN 'refused'
            ELSE 'accepted' END AS status
FROM stored FULL JOIN sent USING (table_name, device_id)"""

ACCEPTED_DEVICES_SQL = (
    f"SELECT device_id FROM ({SIZE_GUARD_SQL}) WHERE status = 'accepted'"
)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the detections merge for every device in the export, without applying the size guard."""
    inputs = open_inputs(spark, folder)
    export_df = inputs["detections_export"]
    target_df = merge.filter_by_senders(
        inputs["detections"],
        export_df.selectExpr("device_id").distinct(),
        DETECTION_KEY,
    )
    return merge.describe_diff(
        merge.snapshot_diff(target_df, export_df, DETECTION_KEY), DETECTION_KEY
    )


SNAPSHOT_DIFF_SQL = f"""
SELECT device_id, id,
       CASE WHEN t.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'delete'
            WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN differing END AS changed_columns
FROM (SELECT * FROM detections SEMI JOIN detections_export USING (device_id)) t
FULL JOIN ({DEDUPED_DETECTIONS_SQL}) s USING (device_id, id),
LATERAL (SELECT concat_ws(',',
    if(t.detected_at IS DISTINCT FROM s.detected_at, 'detected_at', NULL),
    if(t.label_id IS DISTINCT FROM s.label_id, 'label_id', NULL),
    if(t.confidence IS DISTINCT FROM s.confidence, 'confidence', NULL),
    if(t.latitude IS DISTINCT FROM s.latitude, 'latitude', NULL),
    if(t.longitude IS DISTINCT FROM s.longitude, 'longitude', NULL),
    if(t.clip_name IS DISTINCT FROM s.clip_name, 'clip_name', NULL),
    if(t.processing_time_ms IS DISTINCT FROM s.processing_time_ms, 'processing_time_ms', NULL),
    if(t.unlikely IS DISTINCT FROM s.unlikely, 'unlikely', NULL),
    if(t.received_at IS DISTINCT FROM s.received_at, 'received_at', NULL)) AS differing)"""


def merge_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered snapshot into bronze detections, subject to the size guard, and return the table."""
    return _run_merge(spark, folder, "detections")


MERGED_DETECTIONS_SQL = f"""
WITH accepted AS ({ACCEPTED_DEVICES_SQL} AND table_name = 'detections')
SELECT * FROM detections ANTI JOIN accepted USING (device_id)
UNION ALL SELECT * EXCLUDE (copies) FROM ({DEDUPED_DETECTIONS_SQL}) SEMI JOIN accepted USING (device_id)"""


def merge_history(
    spark: SparkSession, folder: str, since: datetime = datetime(2026, 11, 1, 0, 7)
) -> DataFrame:
    """Replay a day of three-hourly merges from ``since``, then merge the export twice.

    Returns the merge history, with change and write metrics for each run.
    """
    inputs = open_inputs(spark, folder)
    warehouse = create_warehouse(spark)
    detections_df = inputs.checked("detections")
    export_df = inputs.checked("detections_export")
    initial_df, *earlier_snapshots = (
        detections_df.filter(
            f"received_at <= {literal(since + timedelta(hours=3 * run))}"
        )
        for run in range(8)
    )
    warehouse.bronze["detections"].replace(initial_df)
    for run_no, snapshot_df in enumerate(
        [*earlier_snapshots, detections_df, export_df, export_df], start=1
    ):
        with scratch_scope(spark):
            history_df = bronze.merge_and_record(
                warehouse, "detections", snapshot_df, run_no
            )
    return history_df


def merge_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered snapshot into bronze telemetry, keyed on the raw timestamp string, and return the table."""
    return _run_merge(spark, folder, "raw_telemetry")


MERGED_READINGS_SQL = f"""
WITH accepted AS ({ACCEPTED_DEVICES_SQL} AND table_name = 'raw_telemetry')
SELECT * FROM raw_telemetry ANTI JOIN accepted USING (device_id)
UNION ALL
SELECT s.* FROM ({DEDUPED_READINGS_SQL}) s LEFT JOIN raw_telemetry USING (device_id, recorded_at)
WHERE s.device_id IN (FROM accepted)"""


def upsert_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert rows received since each device's last load into bronze detections and return the table."""
    warehouse, delivery = _prepare_load(spark, folder, "detections")
    return bronze.upsert_arrivals(warehouse, delivery["detections"])


UPSERTED_DETECTIONS_SQL = f"""
WITH arrived AS (
    SELECT * EXCLUDE (copies) FROM ({DEDUPED_DETECTIONS_SQL}) s
    WHERE received_at > (SELECT coalesce(max(received_at), '-infinity') FROM detections WHERE device_id = s.device_id))
SELECT * FROM arrived UNION ALL SELECT * FROM detections ANTI JOIN arrived USING (device_id, id)"""


def bronze_merge_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both exports, overwrite the lookup tables, and report changes per table and device."""
    inputs = open_inputs(spark, folder)
    warehouse = create_warehouse(spark)
    bronze.import_missing(warehouse, inputs, bronze.EXPORTS)
    return bronze.load_bronze(warehouse, bronze.read_delivery(inputs, _DELIVERY_TABLES))


MERGE_REPORT_SQL = f"""
WITH changes AS (
    SELECT 'detections' AS table_name, device_id, change_type FROM ({SNAPSHOT_DIFF_SQL})
    UNION ALL
    SELECT 'raw_telemetry', device_id,
           CASE WHEN t.device_id IS NULL THEN 'insert' WHEN s.device_id IS NULL THEN 'delete'
                WHEN t IS DISTINCT FROM s THEN 'update' END
    FROM raw_telemetry t FULL JOIN ({DEDUPED_READINGS_SQL}) s USING (device_id, recorded_at))
SELECT table_name, device_id, status, source_rows, rows_before,
       count(*) FILTER (status = 'accepted' AND change_type = 'insert') AS inserted,
       count(*) FILTER (status = 'accepted' AND change_type = 'update') AS updated,
       count(*) FILTER (status = 'accepted' AND change_type = 'delete') AS deleted,
       rows_before + inserted - deleted AS rows_after
FROM ({SIZE_GUARD_SQL}) LEFT JOIN changes USING (table_name, device_id)
GROUP BY table_name, device_id, status, source_rows, rows_before"""


def bronze_full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the four delivered bronze tables and report their row counts before and after."""
    return bronze.reload_bronze(*_prepare_load(spark, folder, *_DELIVERY_TABLES))


RELOAD_REPORT_SQL = """
SELECT table_name, if(sent = 0, 'refused', 'replaced') AS status,
       rows_before, if(sent = 0, rows_before, sent) AS rows_after
FROM (VALUES ('detections', (SELECT count(*) FROM detections), (SELECT count(*) FROM detections_export)),
             ('raw_telemetry', (SELECT count(*) FROM raw_telemetry), (SELECT count(*) FROM telemetry_export)),
             ('species_labels', (SELECT count(*) FROM species_labels), (SELECT count(*) FROM species_labels)),
             ('taxonomy', (SELECT count(*) FROM taxonomy), (SELECT count(*) FROM taxonomy))
) sizes(table_name, rows_before, sent)"""


def _prepare_load(
    spark: SparkSession, folder: str, *table_names: str
) -> tuple[Warehouse, bronze.Delivery]:
    inputs = open_inputs(spark, folder)
    warehouse = create_warehouse(spark)
    _, delivery = run_concurrently(
        spark,
        lambda: bronze.import_missing(warehouse, inputs, table_names),
        lambda: bronze.read_delivery(inputs, table_names),
    )
    return warehouse, delivery


def _run_merge(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    warehouse, delivery = _prepare_load(spark, folder, table_name)
    return bronze.merge_export(warehouse, table_name, delivery[table_name])
