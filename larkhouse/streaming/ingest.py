"""A streaming job that mirrors each device's detections database into a table as snapshots are uploaded."""

from functools import cached_property, partial

from pyspark.sql import DataFrame

from larkhouse.functions.times import epoch_to_utc
from larkhouse.operators.dedupe import dedupe_by_key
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
    MergeKey,
    build_schema,
)
from larkhouse.session import run_concurrently
from larkhouse.sources.loads import append_unseen, mirror_senders
from larkhouse.sources.sqlite_files import read_rows
from larkhouse.sources.tables import AppendOnlyTable, Table
from larkhouse.streaming.base import TableStream

_SNAPSHOT_ROWS_SCHEMA = build_schema(build_schema(device_id=BIGINT), DEVICE_DETECTIONS)


class SnapshotIngest(TableStream):
    """Validates uploads in order and replaces each device's rows with its latest applied snapshot.

    A snapshot is applied if it is valid, non-empty, and newer and not much smaller than the last applied one.
    Each is a full database, so only the latest applied snapshot per device in a micro-batch is decoded.
    """

    inputs = ("snapshot_files",)
    arrival_order = "upload_id"

    @cached_property
    def _detections(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/detections",
            _SNAPSHOT_ROWS_SCHEMA,
            self.layout.by_device(epoch_to_utc("detected_at")),
        )

    @cached_property
    def _last_applied(self) -> Table:
        return Table(self.spark, f"{self.folder}/last_applied", VERDICTS_SCHEMA)

    @cached_property
    def _rejected(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            f"{self.folder}/rejected",
            VERDICTS_SCHEMA,
            self.layout.by_time("modified_at"),
        )

    def prepare(self, uploads: DataFrame) -> DataFrame:
        return of_dataset(uploads, DETECTIONS).drop("dataset")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Verdicts depend on _last_applied, which is committed last so a replayed micro-batch gets the same verdicts.
        if self._last_applied.last_run() == batch_id:
            return
        previous_state = self._last_applied.read()
        verdicts = self._staged(assign_upload_verdicts(batch_df, previous_state))
        applied_uploads = verdicts.filter(f"verdict = '{APPLIED}'")
        latest_uploads = dedupe_by_key(
            applied_uploads, DEVICE_KEY_COLUMNS, newest="modified_at"
        )
        detections = read_rows(
            pick(batch_df, latest_uploads).selectExpr("device_id", "content"),
            "detections",
            DEVICE_DETECTIONS,
        )
        run_concurrently(
            self.spark,
            partial(
                mirror_senders,
                self._detections,
                detections,
                applied_uploads,
                MergeKey("id", DEVICE_KEY_COLUMNS),
            ),
            partial(
                append_unseen,
                self._rejected,
                verdicts.filter(f"verdict != '{APPLIED}'"),
                ["upload_id"],
            ),
        )
        updated_state = dedupe_by_key(
            previous_state.unionByName(applied_uploads),
            DEVICE_KEY_COLUMNS,
            newest="modified_at",
        )
        self._last_applied.replace(updated_state, run=batch_id)

    def result(self) -> DataFrame:
        return self._detections.read()

    def rejected(self) -> DataFrame:
        """Read the rejected uploads, with the rejection reason in ``verdict``."""
        return self._rejected.read()
