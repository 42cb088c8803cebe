"""Uptime monitoring streams: device sessions by event time, and device and hub outages by arrival time."""

from collections.abc import Callable
from datetime import date, datetime
from functools import cached_property
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larkhouse.functions.measurements import clamp
from larkhouse.functions.sql import exprs, literal, to_naive_utc
from larkhouse.functions.times import HOUR, epoch_to_utc, iso_to_utc, time_bucket_index
from larkhouse.operators.frames import (
    cast_timestamps_to_ntz,
    union_by_name,
    with_column,
)
from larkhouse.operators.lookups import broadcast_if_small, join_group_summary
from larkhouse.operators.series import (
    merge_spans,
    aggregate_bucket_spans,
    with_next_start,
)
from larkhouse.operators.time_joins import interval_join
from larkhouse.plans.staging import standardize_readings
from larkhouse.schemas import BIGINT, DEVICE_KEY_COLUMNS, TIME, MergeKey, build_schema
from larkhouse.sources import files
from larkhouse.sources.literals import no_rows
from larkhouse.sources.loads import replace_rows
from larkhouse.sources.partitions import collect_partition_values
from larkhouse.sources.scratch import materialize, scratch_scope
from larkhouse.sources.tables import Table
from larkhouse.streaming.base import TableStream

_SESSIONS_SCHEMA = build_schema(
    device_id=BIGINT, first_reading=TIME, last_reading=TIME, readings=BIGINT
)
_OUTAGES_SCHEMA = build_schema(
    online_since=TIME, silent_since=TIME, alert_at=TIME, recovered_at=TIME
)
_DELAYED_ROWS_SCHEMA = build_schema(own_time=TIME, copies=BIGINT)


class DeviceSessions(TableStream):
    """Sessionizes each device's readings, starting a new session after a gap longer than ``rules.max_silence``.

    A late reading can extend an existing session or merge two. Sessions are partitioned by end time, so a micro-batch
    scans its devices' buckets from its earliest reading onwards and merges only sessions within the gap of its readings.
    """

    inputs = ("raw_telemetry",)

    @cached_property
    def _sessions(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/sessions",
            _SESSIONS_SCHEMA,
            self.layout.by_device("last_reading"),
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return standardize_readings(readings).selectExpr("device_id", "recorded_at_utc")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._sessions.last_run() == batch_id:
            return
        max_gap = self.rules.max_silence
        spans = self._staged(
            cast_timestamps_to_ntz(
                aggregate_bucket_spans(
                    batch, "recorded_at_utc", max_gap, DEVICE_KEY_COLUMNS
                )
            )
        )
        within_gap = f"last_reading >= _from - {literal(max_gap)} AND first_reading <= _to + {literal(max_gap)}"
        affected = _read_adjacent_rows(
            self._sessions, spans, f"first_at - {literal(max_gap)}", within_gap
        )
        sessions = merge_spans(spans.union(affected), max_gap, DEVICE_KEY_COLUMNS).toDF(
            *_SESSIONS_SCHEMA.names
        )
        replace_rows(
            self._sessions,
            affected,
            sessions,
            MergeKey("first_reading", DEVICE_KEY_COLUMNS),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._sessions.read()


class Watchdog(TableStream):
    """Raises one alert per gap longer than ``rules.max_silence`` in a series of arrivals, and resolves it on recovery.

    The table has one row per online interval of a series, with ``alert_at`` set once the following gap exceeds the
    threshold. Rows are partitioned by recovery time, so open intervals all fall in the last period. The clock is
    persisted and monotonic: both arrivals and ``advance_clock`` can only move it forward.
    """

    by: ClassVar[tuple[str, ...]]
    columns: ClassVar[StructType]

    @cached_property
    def _silences(self) -> Table:
        partitioning = self.layout.by_device if self.by else self.layout.by_time
        return Table(
            self.spark,
            f"{self.folder}/silences",
            self.columns,
            partitioning("recovered_at"),
        )

    def watch(
        self,
        query: StreamingQuery,
        clock: Callable[[], datetime],
        poll_seconds: float = 30,
    ) -> None:
        """Poll the UTC ``clock`` until the query terminates, so inactivity is detected even when no rows arrive.

        While files are pending, only their rows advance the clock, since they may show that there was no gap.
        """
        while not query.awaitTermination(poll_seconds):
            if query.lastProgress and not query.status["isDataAvailable"]:
                self.advance_clock(clock())
        self.advance_clock(clock())

    def advance_clock(self, now: datetime) -> None:
        """Raise the alerts that are due as of the UTC timestamp ``now``."""
        with self._writing, scratch_scope(self.spark):
            alert_at = self._alert_at(now)
            table = self._silences
            open_intervals = table.read(
                table.partitioning.between(table.partitions(), date.max, None)
            )
            overdue = open_intervals.filter(
                f"alert_at IS NULL AND {alert_at} IS NOT NULL"
            )
            if not overdue.isEmpty():
                self._replace(overdue, with_column(overdue, "alert_at", alert_at))

    def result(self) -> DataFrame:
        return self._silences.read().filter("alert_at IS NOT NULL").drop("online_since")

    def _signs_of_life(self, batch: DataFrame) -> DataFrame:
        return self._staged(
            aggregate_bucket_spans(
                batch, "received_at", self.rules.max_silence, self.by
            )
        )

    def _add_signs(self, spans: DataFrame) -> None:
        """Merge arrival spans with the stored online intervals whose following gap had not ended before the spans."""
        (latest_arrival,) = spans.selectExpr("max(last_at)").first()
        if latest_arrival is None:
            return
        affected = _read_adjacent_rows(
            self._silences, spans, "first_at", "coalesce(recovered_at, _from) >= _from"
        )
        all_spans = spans.union(
            affected.selectExpr(*self.by, "online_since", "silent_since", "0L")
        )
        online_intervals = with_next_start(
            merge_spans(all_spans, self.rules.max_silence, self.by), self.by
        ).selectExpr(
            *self.by,
            "first_at AS online_since",
            "last_at AS silent_since",
            "next_at AS recovered_at",
        )
        with_alerts = with_column(
            online_intervals, "alert_at", self._alert_at(latest_arrival)
        )
        self._replace(
            affected, union_by_name([no_rows(self.spark, self.columns), with_alerts])
        )
        self.advance_clock(latest_arrival)

    def _replace(self, old_rows: DataFrame, new_rows: DataFrame) -> None:
        replace_rows(
            self._silences, old_rows, new_rows, MergeKey("online_since", self.by)
        )

    def _alert_at(self, timestamp: datetime) -> str:
        """Advance the persisted clock to ``timestamp`` if later, and return the ``alert_at`` SQL as of the clock."""
        clock_path = f"{self.folder}/clock"
        now = max(
            to_naive_utc(timestamp),
            datetime.fromisoformat(
                files.read_small_file(self.spark, clock_path) or str(datetime.min)
            ),
        )
        files.write_note(self.spark, clock_path, str(now))
        deadline = f"silent_since + {literal(self.rules.max_silence)}"
        return (
            f"IF(coalesce(recovered_at, {literal(now)}) > {deadline}, {deadline}, NULL)"
        )


class HeartbeatAlerts(Watchdog):
    """Alerts on each device whose readings stop arriving."""

    inputs = ("raw_telemetry",)
    by = DEVICE_KEY_COLUMNS
    columns = build_schema(build_schema(device_id=BIGINT), _OUTAGES_SCHEMA)

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.selectExpr("device_id", "received_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._add_signs(self._signs_of_life(batch))


class HubOutages(Watchdog):
    """Alerts when no data arrives from any device, and counts late-arriving rows with event times in the outage.

    A late file can still shorten or split an outage, so the event times of delayed rows are persisted and the backlog
    is recounted whenever an outage changes or gains a delayed row. Rows received after ``until`` are excluded.
    """

    inputs = ("detections", "raw_telemetry")
    by = ()
    columns = build_schema(_OUTAGES_SCHEMA, backlog_rows=BIGINT)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        until: datetime = datetime.max,
        **settings: Any,
    ) -> None:
        super().__init__(spark, folder, **settings)
        self.until = until
        self._delayed = Table(
            spark,
            f"{self.folder}/delayed",
            _DELAYED_ROWS_SCHEMA,
            self.layout.by_time("own_time"),
        )

    def prepare(self, detections: DataFrame, readings: DataFrame) -> DataFrame:
        detection_arrivals = detections.selectExpr(
            "received_at", f"{epoch_to_utc('detected_at')} AS own_time"
        )
        arrivals = detection_arrivals.union(
            readings.selectExpr("received_at", iso_to_utc("recorded_at"))
        )
        return cast_timestamps_to_ntz(
            arrivals.filter(f"received_at <= {literal(self.until)}")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = self._staged(batch)
        spans = self._signs_of_life(batch)
        delayed = materialize(self._possible_backlog(batch, spans))
        if self._delayed.last_run() != batch_id:
            self._delayed.draft_change(
                delayed, [], self._delayed.partitions_of(delayed)
            ).commit(batch_id)
            self._delayed.compact()
        self._add_signs(spans)
        self._count_backlogs(delayed)

    def result(self) -> DataFrame:
        return super().result().fillna(0, "backlog_rows")

    def _possible_backlog(self, batch: DataFrame, spans: DataFrame) -> DataFrame:
        """Count delayed rows per event time, excluding the majority that fall in one of the batch's online spans."""
        same_bucket = " = ".join(
            time_bucket_index(column, self.rules.max_silence)
            for column in ("own_time", "first_at")
        )
        within_span = exprs(f"{same_bucket} AND own_time BETWEEN first_at AND last_at")
        candidates = batch.filter("own_time < received_at").join(
            broadcast_if_small(spans), within_span, "left_anti"
        )
        return candidates.groupBy("own_time").agg(*exprs("count(*) AS copies"))

    def _count_backlogs(self, newly_delayed: DataFrame) -> None:
        def count_per_outage(delayed: DataFrame, outages: DataFrame) -> DataFrame:
            matched = interval_join(
                delayed, outages, "own_time", "silent_since", "recovered_at", HOUR
            )
            return matched.groupBy("online_since").agg(*exprs("sum(copies) AS counted"))

        recovered = self._silences.read().filter("recovered_at IS NOT NULL")
        with_new_counts = recovered.join(
            count_per_outage(newly_delayed, recovered), "online_since", "left"
        )
        stale = materialize(
            with_new_counts.filter("backlog_rows IS NULL OR counted > 0").drop(
                "counted"
            )
        )
        days = stale.selectExpr(
            "explode(sequence(to_date(silent_since), to_date(recovered_at))) AS day"
        )
        if periods := collect_partition_values(
            days, self._delayed.partitioning.period_of("day")
        ):
            recounted = stale.join(
                count_per_outage(self._delayed.read(periods), stale),
                "online_since",
                "left",
            )
            self._replace(
                stale,
                with_column(recounted, "backlog_rows", "coalesce(counted, 0)").drop(
                    "counted"
                ),
            )


def _read_adjacent_rows(
    table: Table, spans: DataFrame, start_expr: str, condition: str
) -> DataFrame:
    """Return the stored rows matching ``condition``, where ``_from`` and ``_to`` are the bounds of their series' spans.

    The scan is pruned to those series' buckets, from the minimum of ``start_expr`` onwards.
    """
    partitioning = table.partitioning
    (start,) = spans.selectExpr(
        clamp(f"to_date(min({start_expr}))", date.min, date.max)
    ).first()
    stored = table.read(
        partitioning.in_buckets_of(
            partitioning.between(table.partitions(), start, None), spans
        )
    )
    bounds = spans.groupBy(*partitioning.by).agg(
        *exprs("min(first_at) AS _from", "max(last_at) AS _to")
    )
    return materialize(
        join_group_summary(stored, bounds, partitioning.by)
        .filter(condition)
        .select(*stored.columns)
    )
