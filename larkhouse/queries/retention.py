"""Backup queries and dry runs of the retention policies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larkhouse.jobs.backup import SOURCE_TABLES, back_up_tables
from larkhouse.plans import retention
from larkhouse.queries.common import open_inputs
from larkhouse.queries.models import DETECTIONS_WITH_UTC_SQL
from larkhouse.sources.scratch import new_scratch_path


def nightly_backup(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2026, 11, 2, 3, 2)
) -> DataFrame:
    """Write a timestamped backup of each source table and report whether its rows match the source."""
    inputs = open_inputs(spark, folder)
    return back_up_tables(
        spark,
        {name: inputs[name] for name in SOURCE_TABLES},
        new_scratch_path(spark, "backups"),
        as_of,
    )


BACKUP_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, '20261102_030200' AS stamp, count(*) AS source_rows, count(*) AS restored_rows,
               true AS verified FROM {name}"""
    for name in SOURCE_TABLES
)


def backup_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return backups older than the latest seven per device and dataset."""
    return retention.find_expired_backups(open_inputs(spark, folder)["backup_manifest"])


EXPIRED_BACKUPS_SQL = """
SELECT *, row_number() OVER (PARTITION BY device_id, dataset ORDER BY stamp DESC, path DESC)::INT AS age_rank
FROM backup_manifest WHERE path[-4:] NOT IN ('-wal', '-shm') QUALIFY age_rank > 7"""


def missed_backups(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranges of consecutive nights with no backup, per device and dataset."""
    return retention.find_missed_backups(open_inputs(spark, folder)["backup_manifest"])


MISSED_BACKUPS_SQL = """
SELECT device_id, dataset, night + 1 AS first_missed,
       lead(night) OVER (PARTITION BY device_id, dataset ORDER BY night) - 1 AS last_missed,
       last_missed - night AS missed_nights
FROM (SELECT *, try_strptime(stamp[:9], '%Y%m%d_')::DATE AS night FROM backup_manifest
      WHERE path[-4:] NOT IN ('-wal', '-shm') AND size_bytes IS DISTINCT FROM 0)
QUALIFY missed_nights > 0"""


def clip_expiry(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2026, 12, 1)
) -> DataFrame:
    """Return the audio clips that a 90-day lifecycle rule would delete."""
    return retention.find_expired_clips(open_inputs(spark, folder)["detections"], as_of)


EXPIRED_CLIPS_SQL = f"""
SELECT device_id, clip_name, max(detected_at_utc) AS last_detected_at_utc, count(*) AS detections
FROM ({DETECTIONS_WITH_UTC_SQL}) WHERE clip_name LIKE '%.wav'
GROUP BY ALL HAVING max(detected_at) < epoch(TIMESTAMP '2026-12-01') - 90 * 86400 AND last_detected_at_utc NOTNULL"""
