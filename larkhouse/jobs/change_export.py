"""Change data capture (CDC) between each device's consecutive database snapshots, to avoid exporting full snapshots."""

import logging

from pyspark.sql import DataFrame

from larkhouse.errors import VerificationFailure
from larkhouse.functions.sql import exprs
from larkhouse.operators.dedupe import dedupe_by_key, nulls_last_sort_fields
from larkhouse.operators.frames import union_by_name, with_columns
from larkhouse.operators.lookups import broadcast_if_small, join_group_summary
from larkhouse.operators.merge import DELETE, INSERT, UPDATE
from larkhouse.plans.upload_verdicts import (
    APPLIED,
    VERDICTS_SCHEMA,
    assign_upload_verdicts,
)
from larkhouse.plans.uploads import DETECTIONS, of_dataset, pick
from larkhouse.schemas import (
    BIGINT,
    DEVICE_KEY_COLUMNS,
    DEVICE_DETECTIONS,
    STRING,
    build_schema,
)
from larkhouse.sources.scratch import materialize, scratch_scope
from larkhouse.sources.sqlite_files import read_rows
from larkhouse.sources.tables import Table

log = logging.getLogger(__name__)

CHANGES_SCHEMA = build_schema(
    build_schema(
        device_id=BIGINT,
        upload_id=BIGINT,
        previous_upload_id=BIGINT,
        change_type=STRING,
    ),
    DEVICE_DETECTIONS,
)

_COMPARED_COLUMNS = [name for name in DEVICE_DETECTIONS.names if name != "id"]
_VALUES_STRUCT = f"struct({', '.join(nulls_last_sort_fields(_COMPARED_COLUMNS))})"


def export_changes(uploads: DataFrame, folder: str) -> DataFrame:
    """Append each newly applied upload's inserts, updates and deletes to ``<folder>/changes`` and return the table.

    Uploads are validated as in the ingest stream, so corrupt, superseded or shrunken files produce no changes. Each run
    reads only the uploads after each device's last applied upload and writes one Parquet folder. Earlier files need
    not be retained, since their rows can be reconstructed from the exported changes.
    """
    spark = uploads.sparkSession
    changes_table = Table(spark, f"{folder}/changes", CHANGES_SCHEMA)
    checkpoint_table = Table(spark, f"{folder}/last_applied", VERDICTS_SCHEMA)
    with scratch_scope(spark):
        last_applied, uploads = checkpoint_table.read(), of_dataset(
            uploads, DETECTIONS
        ).drop("dataset")
        applied = materialize(
            _link_adjacent_uploads(
                assign_upload_verdicts(
                    _find_pending_uploads(uploads, last_applied), last_applied
                ),
                last_applied,
            )
        )
        prior_changes = changes_table.read().join(
            broadcast_if_small(applied.select("device_id")), "device_id", "left_semi"
        )
        # Skip uploads already exported by a run that was interrupted between its two commits.
        changes = materialize(
            _after(
                _diff_consecutive_uploads(
                    pick(uploads, applied), applied, prior_changes
                ),
                prior_changes,
            )
        )

        draft = changes_table.draft_change(
            changes, [], changes_table.partitions_of(changes)
        )
        if (written_count := draft.written().count()) != changes.count():
            raise VerificationFailure(
                f"{changes_table.path} got {written_count} of {changes.count()} changes"
            )
        draft.commit()
        checkpoint_table.replace(
            dedupe_by_key(
                last_applied.union(applied.select(*VERDICTS_SCHEMA.names)),
                DEVICE_KEY_COLUMNS,
                newest="modified_at",
            )
        )
    log.info("exported %d changes to %s", written_count, changes_table.path)
    return changes_table.read()


def _find_pending_uploads(uploads: DataFrame, last_applied: DataFrame) -> DataFrame:
    """Return uploads after their device's last applied one. Only the few below the global watermark need a lookup."""
    (global_watermark,) = last_applied.selectExpr("max(upload_id)").first()
    if global_watermark is None:
        return uploads
    older_uploads = uploads.filter(f"upload_id <= {global_watermark}")
    late_upload_ids = materialize(
        _after(older_uploads.select("device_id", "upload_id"), last_applied)
    )
    return uploads.filter(f"upload_id > {global_watermark}").unionByName(
        pick(older_uploads, late_upload_ids)
    )


def _after(df: DataFrame, processed: DataFrame) -> DataFrame:
    """Keep rows whose ``upload_id`` exceeds their device's maximum in ``processed``, and all rows of new devices."""
    watermarks = processed.groupBy("device_id").agg(*exprs("max(upload_id) AS reached"))
    return (
        join_group_summary(df, watermarks, DEVICE_KEY_COLUMNS)
        .filter("reached IS NULL OR upload_id > reached")
        .drop("reached")
    )


def _link_adjacent_uploads(verdicts: DataFrame, last_applied: DataFrame) -> DataFrame:
    """Return the newly applied uploads with the IDs of their device's previous and next applied uploads."""
    device_window = "OVER (PARTITION BY device_id ORDER BY upload_id)"
    applied = union_by_name(
        [
            last_applied,
            verdicts.filter(f"verdict = '{APPLIED}'").selectExpr("*", "true AS is_new"),
        ]
    )
    return with_columns(
        applied,
        previous_upload_id=f"lag(upload_id) {device_window}",
        next_upload_id=f"lead(upload_id) {device_window}",
        is_first=f"lag(is_new) {device_window} IS NULL",
    ).filter("is_new")


def _diff_consecutive_uploads(
    uploads: DataFrame, applied: DataFrame, prior_changes: DataFrame
) -> DataFrame:
    """Diff each upload against its predecessor in one shuffle, emitting each row as both a new and an old version."""
    decoded = read_rows(
        uploads.select("upload_id", "content"), "detections", DEVICE_DETECTIONS
    )
    stack_expr = f"stack(2, upload_id, previous_upload_id, {_VALUES_STRUCT}, NULL, next_upload_id, upload_id, NULL, {_VALUES_STRUCT})"
    versions = decoded.join(broadcast_if_small(applied), "upload_id").selectExpr(
        "device_id", "id", f"{stack_expr} AS (upload_id, previous_upload_id, new, old)"
    )
    boundary_columns = (
        "device_id",
        "upload_id AS first_new",
        "previous_upload_id AS last_old",
    )
    first_uploads = applied.filter("is_first").selectExpr(*boundary_columns)
    history = prior_changes.join(broadcast_if_small(first_uploads), "device_id").filter(
        "upload_id <= last_old"
    )
    last_state_expr = f"max_by(IF(change_type = '{DELETE}', NULL, {_VALUES_STRUCT}), upload_id) AS old"
    prior_state = history.groupBy("id", "device_id", "first_new", "last_old").agg(
        *exprs(last_state_expr)
    )

    keys = ["id", "device_id", "upload_id", "previous_upload_id"]
    version_pairs = union_by_name(
        [versions.filter("upload_id IS NOT NULL"), prior_state.toDF(*keys, "old")]
    ).groupBy(*keys)
    changed_rows = version_pairs.agg(
        *exprs("min(new) AS new", "min(old) AS old")
    ).filter("NOT old <=> new")
    change_type = f"IF(old IS NULL, '{INSERT}', IF(new IS NULL, '{DELETE}', '{UPDATE}')) AS change_type"
    return changed_rows.selectExpr(
        *keys,
        change_type,
        *(f"coalesce(new, old).{name} AS {name}" for name in _COMPARED_COLUMNS),
    )
