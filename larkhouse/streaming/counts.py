"""Streaming jobs that store or count incoming rows, handling redelivered and late-arriving data."""

from functools import cached_property

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs
from larkhouse.functions.times import (
    hour_start,
    iso_to_utc,
    seconds_between,
    to_micros,
    to_whole_seconds,
)
from larkhouse.operators.filters import filter_time
from larkhouse.operators.frames import cast_timestamps_to_ntz
from larkhouse.plans.models import Models
from larkhouse.schemas import (
    BIGINT,
    BOOLEAN,
    DEVICE_KEY_COLUMNS,
    DOUBLE,
    READING_KEY,
    STRING,
    TIME,
    MergeKey,
    build_schema,
)
from larkhouse.sources.loads import (
    append_unseen,
    replace_rows,
    read_matching_hours,
    lookup_existing_rows,
    upsert_in_place,
)
from larkhouse.sources.tables import AppendOnlyTable, Table
from larkhouse.streaming.base import TableStream

_READINGS_SCHEMA = build_schema(
    device_id=BIGINT,
    recorded_at=STRING,
    recorded_at_utc=TIME,
    temperature_c=DOUBLE,
    humidity_pct=DOUBLE,
    pressure_hpa=DOUBLE,
)
_COUNTED_EVENTS_SCHEMA = build_schema(
    device_id=BIGINT, hour_start=TIME, is_reading=BOOLEAN, identity=BIGINT
)
_COUNTS_SCHEMA = build_schema(
    device_id=BIGINT, hour_start=TIME, detections=BIGINT, readings=BIGINT
)
_DELAYS_SCHEMA = build_schema(
    device_id=BIGINT,
    hour_start=TIME,
    received=BIGINT,
    delayed=BIGINT,
    max_delay_seconds=BIGINT,
)
_DEVICE_HOUR_KEY = MergeKey("hour_start", DEVICE_KEY_COLUMNS)


class UniqueReadings(TableStream):
    """Deduplicates readings by device and raw timestamp, keeping the first arrival and dropping invalid timestamps."""

    inputs = ("telemetry_export",)

    @cached_property
    def _readings(self) -> AppendOnlyTable:
        partitioning = self.layout.by_device("recorded_at_utc")
        return AppendOnlyTable(
            self.spark, f"{self.folder}/readings", _READINGS_SCHEMA, partitioning
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        parsed_df = readings.selectExpr(
            "* EXCEPT (received_at)", f"{iso_to_utc('recorded_at')} AS recorded_at_utc"
        )
        return cast_timestamps_to_ntz(filter_time(parsed_df, "recorded_at_utc"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_unseen(self._readings, self._staged(batch_df), READING_KEY.columns)

    def result(self) -> DataFrame:
        return self._readings.read()


class HourlyCounts(TableStream):
    """Counts accepted detections and distinct reading timestamps per device and UTC hour.

    Events are stored by detection ID or reading timestamp, and each micro-batch recomputes the affected
    device hours from those stored events. Duplicate rows are therefore counted once.
    """

    inputs = ("detections", "raw_telemetry")

    @cached_property
    def _counted(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            f"{self.folder}/counted",
            _COUNTED_EVENTS_SCHEMA,
            self.layout.by_device("hour_start"),
        )

    @cached_property
    def _counts(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/counts",
            _COUNTS_SCHEMA,
            self.layout.by_device("hour_start"),
        )

    def prepare(self, detections: DataFrame, readings: DataFrame) -> DataFrame:
        models = Models(
            {"detections": detections, "raw_telemetry": readings}, self.rules
        )
        detection_events = models.accepted.selectExpr(
            "device_id", hour_start("detected_at_utc"), "false", "detection_id"
        )
        reading_events = filter_time(models.readings, "recorded_at_utc").selectExpr(
            "device_id",
            hour_start("recorded_at_utc"),
            "true",
            to_micros("recorded_at_utc"),
        )
        return detection_events.union(reading_events).toDF(
            *_COUNTED_EVENTS_SCHEMA.names
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._staged(batch_df)
        append_unseen(self._counted, batch_df, _COUNTED_EVENTS_SCHEMA.names)
        count_exprs = exprs(
            "count_if(NOT is_reading) AS detections", "count_if(is_reading) AS readings"
        )
        updated_counts = (
            read_matching_hours(self._counted, batch_df)
            .groupBy(*_DEVICE_HOUR_KEY.columns)
            .agg(*count_exprs)
        )
        upsert_in_place(self._counts, updated_counts, _DEVICE_HOUR_KEY)

    def result(self) -> DataFrame:
        return self._counts.read()


class ArrivalDelays(TableStream):
    """Counts readings received, and those delayed beyond ``rules.freshness``, per device and arrival hour.

    A burst of delayed readings indicates a device flushing its backlog. Files can themselves arrive days late,
    so there is no watermark: each micro-batch is added to the stored hourly counts exactly once.
    """

    inputs = ("raw_telemetry",)

    @cached_property
    def _delays(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/delays",
            _DELAYS_SCHEMA,
            self.layout.by_device("hour_start"),
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        delay_expr = seconds_between(iso_to_utc("recorded_at"), "received_at")
        return readings.selectExpr(
            "device_id",
            f"{hour_start('received_at')} AS hour_start",
            f"{delay_expr} AS delay",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._delays.last_run() == batch_id:
            return
        delayed_count_expr = (
            f"count_if(delay > {to_whole_seconds(self.rules.freshness)})"
        )
        aggregated_df = batch_df.groupBy(*_DEVICE_HOUR_KEY.columns).agg(
            *exprs("count(*)", delayed_count_expr, "max(delay)")
        )
        batch_stats = self._staged(aggregated_df.toDF(*_DELAYS_SCHEMA.names))
        existing_stats = lookup_existing_rows(
            self._delays, batch_stats, _DEVICE_HOUR_KEY
        )
        merge_exprs = exprs("sum(received)", "sum(delayed)", "max(max_delay_seconds)")
        merged_stats = (
            batch_stats.unionByName(existing_stats)
            .groupBy(*_DEVICE_HOUR_KEY.columns)
            .agg(*merge_exprs)
        )
        replace_rows(
            self._delays,
            existing_stats,
            merged_stats.toDF(*_DELAYS_SCHEMA.names),
            _DEVICE_HOUR_KEY,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._delays.read()
