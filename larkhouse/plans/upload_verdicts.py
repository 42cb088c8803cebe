"""Decide which of a device's successive detection database uploads may replace its stored snapshot."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from larkhouse.operators.merge import MIN_SNAPSHOT_RATIO
from larkhouse.schemas import BIGINT, STRING, TIME, build_schema
from larkhouse.sources.sqlite_files import OK, inspect_databases

APPLIED = "applied"
VERDICTS_SCHEMA = build_schema(
    device_id=BIGINT,
    upload_id=BIGINT,
    modified_at=TIME,
    row_count=BIGINT,
    verdict=STRING,
)


def assign_upload_verdicts(uploads: DataFrame, last_applied: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each upload, using each device's last applied file as the initial state.

    Each verdict depends on the previous ones, which a window function cannot express. Files are inspected
    in parallel, and the sorted pass then streams only per-file metadata, in constant memory.
    """

    def classify_uploads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        device_id = stored_at = stored_row_count = None
        for batch in batches:
            verdicts = []
            for upload in batch.to_pylist():
                if upload["device_id"] != device_id:
                    device_id = upload["device_id"]
                    stored_at = upload["stored_at"]
                    stored_row_count = upload["stored_rows"] or 0
                if upload["status"] != OK:
                    verdicts.append(upload["status"])
                elif stored_at is not None and upload["modified_at"] <= stored_at:
                    verdicts.append("overtaken")
                elif not upload["row_count"]:
                    verdicts.append("no_rows")
                elif upload["row_count"] < MIN_SNAPSHOT_RATIO * stored_row_count:
                    verdicts.append("shrunken")
                else:
                    verdicts.append(APPLIED)
                    stored_at = upload["modified_at"]
                    stored_row_count = upload["row_count"]
            yield batch.append_column(
                "verdict", pa.array(verdicts, pa.string())
            ).select(VERDICTS_SCHEMA.names)

    upload_stats = inspect_databases(uploads, ["detections"]).selectExpr(
        "device_id",
        "upload_id",
        "modified_at",
        "status",
        "row_counts['detections'] AS row_count",
    )
    initial_state = last_applied.selectExpr(
        "device_id", "modified_at AS stored_at", "row_count AS stored_rows"
    )
    partitioned = upload_stats.join(initial_state, "device_id", "left").repartition(
        "device_id"
    )
    return partitioned.sortWithinPartitions("device_id", "upload_id").mapInArrow(
        classify_uploads, VERDICTS_SCHEMA
    )
