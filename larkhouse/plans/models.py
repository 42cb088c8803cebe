"""All models derived from one set of bronze tables, as lazy DataFrames."""

from collections import ChainMap
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from larkhouse.functions.measurements import clamp, in_tiers
from larkhouse.functions.sql import literal, to_naive_utc
from larkhouse.functions.times import (
    DAY,
    epoch_near_dates,
    epoch_on_local_dates,
    iso_near_dates,
)
from larkhouse.operators.frames import cast_timestamps_to_ntz
from larkhouse.operators.lookups import reads_little, join_group_summary
from larkhouse.plans import gold, staging
from larkhouse.plans.names import SpeciesNameLookups
from larkhouse.rules import DEFAULT_RULES, Rules
from larkhouse.schemas import DEVICE_KEY_COLUMNS

EVENT_TABLES = ("detections", "raw_telemetry")
LOOKUP_TABLES = ("species_labels", "taxonomy", "species_common_names")


@dataclass(frozen=True)
class _FilteredTables(Mapping[str, DataFrame]):
    """A mapping that opens tables lazily and applies an optional filter to each."""

    tables: Mapping[str, DataFrame]
    conditions: Mapping[str, str]

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.tables[name].filter(self.conditions[name])
            if name in self.conditions
            else self.tables[name]
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)


@dataclass(frozen=True)
class Models:
    """The lineage from bronze to gold. Nothing is persisted, and a table is opened only when a model needs it.

    Attributes:
        bronze: The event and lookup tables by name, such as an ``Inputs`` folder. Without
            ``species_labels``, the detections must include a ``scientific_name`` column.
    """

    bronze: Mapping[str, DataFrame]
    rules: Rules = DEFAULT_RULES

    @cached_property
    def names(self) -> SpeciesNameLookups:
        """The species name lookup tables."""
        tables = self.bronze
        return SpeciesNameLookups(
            tables.get("species_labels"),
            tables["taxonomy"],
            tables["species_common_names"],
        )

    @cached_property
    def staged_detections(self) -> DataFrame:
        """All detections with UTC timestamps and species names."""
        return cast_timestamps_to_ntz(self._staged)

    @cached_property
    def silver_detections(self) -> DataFrame:
        """The staged detections with normalized scientific names."""
        return staging.clean_detections(self.staged_detections)

    @cached_property
    def readings(self) -> DataFrame:
        """All readings with timezone-aware timestamps. Cheaper to analyze than the silver rows."""
        return staging.standardize_readings(self.bronze["raw_telemetry"])

    @cached_property
    def silver_telemetry(self) -> DataFrame:
        """All readings with UTC timestamps. Identical to staging, since no further cleaning is needed."""
        return cast_timestamps_to_ntz(staging.clean_telemetry(self.readings))

    @cached_property
    def accepted(self) -> DataFrame:
        """One row per detection that qualifies as a fact, with a timezone-aware timestamp and no species names."""
        return staging.standardize_detections(self.bronze["detections"]).filter(
            gold.is_accepted(self.rules)
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The gold fact table."""
        return gold.detection_facts(staging.clean_detections(self._staged), self.rules)

    @cached_property
    def enriched(self) -> DataFrame:
        """A full build of the gold table that joins each accepted detection to its nearest reading."""
        return gold.enriched_detections(
            self.accepted, self.readings, self.names, self.rules
        )

    def alerts(self, as_of: datetime) -> DataFrame:
        """Return the gold table of new-species alerts as of a UTC timestamp."""
        recent_models = self.near_dates(
            (to_naive_utc(as_of) - self.rules.alert_window).date(), None
        )
        return gold.new_species_alerts(
            self.facts, as_of, self.rules, recent_models.facts
        )

    def is_scattered(self, name: str) -> bool:
        """Return whether an event table needs a shuffle to keep each task from writing to every time partition."""
        return not reads_little(self.bronze[name])

    @property
    def slack(self) -> dict[str, timedelta]:
        """Filter margins: the maximum offset from local time of a detection's UTC time or a nearby reading's raw date."""
        return {
            "detections": DAY,
            "raw_telemetry": 3 * DAY + self.rules.reading_tolerance,
        }

    def near_dates(
        self, start: date | None, end: date | None, or_condition: str = "false"
    ) -> "Models":
        """Filter to a superset of the rows gold needs for a local date range, plus rows matching ``or_condition``.

        The predicates use raw columns, so they are pushed down to the Parquet scans and excluded rows are never parsed.
        """
        return self._where(
            detections=f"{epoch_near_dates('detected_at', start, end, self.slack['detections'])} OR {or_condition}",
            raw_telemetry=f"{iso_near_dates('recorded_at', start, end, self.slack['raw_telemetry'])} OR {or_condition}",
        )

    def between(self, start: date | None, end: date | None) -> "Models":
        """Return the models filtered to detections in an inclusive local date range."""
        date_filter = epoch_on_local_dates("detected_at", start, end, self.rules.zone)
        return self.near_dates(start, end)._where(detections=date_filter)

    def in_tiers(self, tiers: Collection[str]) -> "Models":
        """Return the models with detections filtered to the given confidence tiers before any join."""
        return self._where(
            detections=in_tiers(
                "confidence", tiers, self.rules.high_score, self.rules.medium_score
            )
        )

    def reaching(self, cutoffs: DataFrame) -> "Models":
        """Filter to a superset of the rows each device needs from its local ``cutoff`` onward.

        Devices without a cutoff keep all rows. The filters use raw columns, so excluded timestamps are never parsed.
        """
        pruned_tables = self.opened_for(cutoffs).bronze

        def filter_by_cutoff(
            name: str, raw_time_expr: str, bound_template: str
        ) -> DataFrame:
            bound = bound_template.format(f"cutoff - {literal(self.slack[name])}")
            joined = join_group_summary(
                pruned_tables[name],
                cutoffs.selectExpr("device_id", f"{bound} AS _from"),
                DEVICE_KEY_COLUMNS,
            )
            return joined.filter(f"_from IS NULL OR {raw_time_expr} >= _from").drop(
                "_from"
            )

        detections = filter_by_cutoff(
            "detections", "detected_at", "unix_seconds(timestamp({}))"
        )
        readings = filter_by_cutoff(
            "raw_telemetry", "ltrim(recorded_at)", "string(to_date({}))"
        )
        return Models(
            ChainMap(
                {"detections": detections, "raw_telemetry": readings}, self.bronze
            ),
            self.rules,
        )

    def opened_for(self, cutoffs: DataFrame) -> "Models":
        """Prune the scans by the earliest cutoff. New devices are included by id range, so they don't lower that bound."""
        devices = (
            self.bronze["detections"]
            .select("device_id")
            .distinct()
            .join(cutoffs, "device_id", "left")
        )
        new_device_id = "IF(cutoff IS NULL, device_id, NULL)"
        min_cutoff = clamp("to_date(min(cutoff))", date.min, date.max)
        start, min_id, max_id = devices.selectExpr(
            min_cutoff, f"min({new_device_id})", f"max({new_device_id})"
        ).first()
        return self.near_dates(
            start,
            None,
            "false" if min_id is None else f"device_id BETWEEN {min_id} AND {max_id}",
        )

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Models":
        """Return the models with ``filter_fn`` applied to both event tables."""
        return Models(
            ChainMap(
                {name: filter_fn(self.bronze[name]) for name in EVENT_TABLES},
                self.bronze,
            ),
            self.rules,
        )

    def received_by(self, as_of: datetime) -> "Models":
        """Return the models filtered to rows the hub received at or before a UTC timestamp."""
        return self.narrowed(lambda df: df.filter(f"received_at <= {literal(as_of)}"))

    def _where(self, **conditions: str) -> "Models":
        return Models(_FilteredTables(self.bronze, conditions), self.rules)

    @cached_property
    def _staged(self) -> DataFrame:
        return staging.stage_detections(self.bronze["detections"], self.names)
