"""Read-only retention reports for backups and audio clips. Deletion is left to the storage system's tools."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import exprs, literal
from larkhouse.functions.times import DAY, epoch_to_utc, to_timestamp_ntz
from larkhouse.operators.ranking import number_rows
from larkhouse.operators.series import find_gaps

BACKUP_RETENTION_COUNT = 7
CLIP_RETENTION_PERIOD = timedelta(days=90)

# SQLite sidecar files are not backups, so they are never counted or expired.
_IS_BACKUP = "NOT (endswith(path, '-wal') OR endswith(path, '-shm'))"
_BACKUP_GROUP_KEYS = ("device_id", "dataset")


def find_expired_backups(
    manifest: DataFrame, retention_count: int = BACKUP_RETENTION_COUNT
) -> DataFrame:
    """List all but the latest ``retention_count`` backups per device and dataset."""
    ranked = number_rows(
        manifest.filter(_IS_BACKUP),
        [F.desc("stamp"), F.desc("path")],
        "age_rank",
        _BACKUP_GROUP_KEYS,
    )
    return ranked.filter(f"age_rank > {retention_count}").selectExpr(
        *manifest.columns, "int(age_rank) AS age_rank"
    )


def find_missed_backups(manifest: DataFrame) -> DataFrame:
    """List the gaps between nightly backups per device and dataset, ignoring empty files."""
    backup_dates = manifest.filter(f"{_IS_BACKUP} AND NOT size_bytes <=> 0").selectExpr(
        *_BACKUP_GROUP_KEYS,
        r"try_to_date(regexp_extract(stamp, r'^(\d{8})_', 1), 'yyyyMMdd') AS night",
    )
    return find_gaps(backup_dates, "night", DAY, _BACKUP_GROUP_KEYS).selectExpr(
        *_BACKUP_GROUP_KEYS,
        "gap_start + 1 AS first_missed",
        "gap_end - 1 AS last_missed",
        "missing_readings AS missed_nights",
    )


def find_expired_clips(
    detections: DataFrame,
    as_of: datetime,
    retention_period: timedelta = CLIP_RETENTION_PERIOD,
) -> DataFrame:
    """List ``.wav`` clips whose last detection is older than ``retention_period``. Clips with no timestamp are retained."""
    return (
        detections.filter("endswith(clip_name, '.wav')")
        .groupBy("device_id", "clip_name")
        .agg(
            *exprs(
                f"{to_timestamp_ntz(epoch_to_utc('max(detected_at)'))} AS last_detected_at_utc",
                "count(*) AS detections",
            )
        )
        .filter(f"last_detected_at_utc < {literal(as_of - retention_period)}")
    )
