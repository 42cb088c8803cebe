"""Streaming jobs that update gold tables between scheduled refreshes."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from larkhouse.functions.sql import exprs, literal
from larkhouse.operators.dedupe import dedupe_by_key
from larkhouse.operators.filters import filter_time
from larkhouse.operators.frames import cast_timestamps_to_ntz, union_by_name
from larkhouse.operators.time_joins import around
from larkhouse.plans import gold, staging
from larkhouse.plans.models import Models
from larkhouse.plans.names import SpeciesNameLookups
from larkhouse.schemas import (
    BIGINT,
    BOOLEAN,
    DEVICE_KEY_COLUMNS,
    DOUBLE,
    ENRICHED_DETECTIONS,
    GOLD_KEY,
    STRING,
    TIME,
    build_schema,
)
from larkhouse.session import run_concurrently
from larkhouse.sources.loads import upsert_in_place
from larkhouse.sources.partitions import collect_partition_values
from larkhouse.sources.tables import AppendOnlyTable, Table
from larkhouse.streaming.base import TableStream

_DETECTION_FIELDS = build_schema(
    detection_id=BIGINT, label_id=BIGINT, confidence_score=DOUBLE
)
_ARRIVALS_SCHEMA = build_schema(
    build_schema(device_id=BIGINT, time_utc=TIME),
    _DETECTION_FIELDS,
    **dict.fromkeys(gold.MEASUREMENT_COLUMNS, DOUBLE),
)
_FIRST_SIGHTINGS_SCHEMA = build_schema(
    scientific_name=STRING,
    first_detected_at=TIME,
    detection_id=BIGINT,
    device_id=BIGINT,
    confidence_score=DOUBLE,
    is_alert=BOOLEAN,
)


class EnrichedDetections(TableStream):
    """Joins each accepted detection to its nearest reading immediately, and updates it when a nearby reading arrives.

    A stream-stream join cannot update emitted rows or wait weeks for late data. Instead, both streams are stored
    in one arrivals table, and each micro-batch recomputes the affected time ranges for each device.
    """

    inputs = ("detections", "raw_telemetry")

    def __init__(
        self, spark: SparkSession, folder: str, names: SpeciesNameLookups, **kwargs: Any
    ) -> None:
        super().__init__(spark, folder, **kwargs)
        self.names = names

    @cached_property
    def _arrivals(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            f"{self.folder}/arrivals",
            _ARRIVALS_SCHEMA,
            self.layout.by_device("time_utc"),
        )

    @cached_property
    def _enriched(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/enriched",
            ENRICHED_DETECTIONS,
            self.layout.by_device("detected_at"),
        )

    def prepare(self, detections: DataFrame, readings: DataFrame) -> DataFrame:
        models = Models(
            {"detections": detections, "raw_telemetry": readings}, self.rules
        )
        detection_events = models.accepted.selectExpr(
            "device_id", "detected_at_utc AS time_utc", *_DETECTION_FIELDS.names
        )
        reading_events = models.readings.selectExpr(
            "device_id", "recorded_at_utc AS time_utc", *gold.MEASUREMENT_COLUMNS
        )
        return cast_timestamps_to_ntz(
            union_by_name([detection_events, filter_time(reading_events, "time_utc")])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, tolerance = self._staged(batch_df), self.rules.reading_tolerance
        # A recomputed detection is within 2x the tolerance of a new event, so its reading is within 3x.
        margin = 3 * tolerance
        bounds_expr = f"explode(array(time_utc - {literal(margin)}, time_utc, time_utc + {literal(margin)})) AS time_utc"
        history_df = self._arrivals.read(
            collect_partition_values(
                batch_df.selectExpr("device_id", bounds_expr),
                self._arrivals.partitioning.name,
            )
        )

        def get_nearby_events(predicate: str, distance: timedelta) -> DataFrame:
            return around(
                history_df.filter(predicate),
                batch_df,
                "time_utc",
                "time_utc",
                distance,
                DEVICE_KEY_COLUMNS,
            ).union(batch_df.filter(predicate))

        detections = get_nearby_events(
            "detection_id IS NOT NULL", tolerance
        ).selectExpr(
            "device_id", "time_utc AS detected_at_utc", *_DETECTION_FIELDS.names
        )
        readings = get_nearby_events("detection_id IS NULL", margin).withColumnRenamed(
            "time_utc", "recorded_at_utc"
        )
        # Deduplicate because a micro-batch replayed after a restart may already be in the arrivals table.
        updates_df = dedupe_by_key(
            gold.enriched_detections(detections, readings, self.names, self.rules),
            GOLD_KEY.columns,
        )
        run_concurrently(
            self.spark,
            partial(upsert_in_place, self._enriched, updates_df, GOLD_KEY),
            partial(self._arrivals.append, batch_df),
        )

    def result(self) -> DataFrame:
        return self._enriched.read()


class FirstSightings(TableStream):
    """Tracks each species' earliest detection and flags new-species alerts as of the UTC time from ``clock``.

    The label set bounds the number of species, so this job uses Spark's state store and needs no watermark.
    """

    inputs = ("detections",)
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: SpeciesNameLookups,
        clock: Callable[[], datetime],
        **kwargs: Any,
    ) -> None:
        super().__init__(spark, folder, **kwargs)
        self.names, self.clock = names, clock
        self._sightings = Table(
            spark, f"{self.folder}/first_sightings", _FIRST_SIGHTINGS_SCHEMA
        )

    def prepare(self, detections: DataFrame) -> DataFrame:
        silver_df = staging.clean_detections(
            staging.stage_detections(detections, self.names)
        )
        facts = gold.detection_facts(silver_df, self.rules).filter(
            "scientific_name IS NOT NULL"
        )
        earliest_expr = "min(struct(detected_at, -confidence_score AS minus_score, detection_id, device_id)) AS earliest"
        return facts.groupBy("scientific_name").agg(*exprs(earliest_expr))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sightings = batch_df.selectExpr(
            "scientific_name",
            "earliest.detected_at AS first_detected_at",
            "earliest.detection_id",
            "earliest.device_id",
            "-earliest.minus_score AS confidence_score",
        )
        is_alert = gold.new_species_alert_condition(
            "first_detected_at", self.clock(), self.rules
        )
        self._sightings.replace(sightings.selectExpr("*", f"{is_alert} AS is_alert"))

    def result(self) -> DataFrame:
        return self._sightings.read()
