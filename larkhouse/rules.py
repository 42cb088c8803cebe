"""Business rules for transforming raw detections and readings into gold tables."""

import tomllib
from dataclasses import dataclass, fields
from datetime import date, timedelta


@dataclass(frozen=True)
class Rules:
    """Thresholds and windows shared by every model. The defaults are the fleet's production values.

    Attributes:
        zone: Time zone of the gold tables. Everything upstream of gold is in UTC.
        zone_label: Time zone abbreviation, shown after local times.
        min_score: Minimum classifier score for a detection to be accepted.
        medium_score: Minimum score for the ``Medium`` tier.
        high_score: Minimum score for the ``High`` tier.
        alert_score: Minimum score for a first sighting to raise an alert.
        excluded_dates: UTC dates whose detections are dropped; by default the microphone test days.
        reading_tolerance: Maximum time difference between a detection and its matched reading.
        reading_cadence: Interval between consecutive readings from a healthy device.
        lookback: Window before a device's latest stored row that an incremental run recomputes.
        alert_window: How long a first sighting remains eligible for an alert.
        freshness: Age beyond which a device's latest data is stale.
        upload_age: Age beyond which a device's latest uploaded file is stale.
        max_silence: Maximum gap between readings or uploads that still counts as online.
    """

    zone: str = "America/Chicago"
    zone_label: str = "CT"
    min_score: float = 0.30
    medium_score: float = 0.50
    high_score: float = 0.70
    alert_score: float = 0.70
    excluded_dates: tuple[date, ...] = (date(2026, 8, 16), date(2026, 8, 17))
    reading_tolerance: timedelta = timedelta(minutes=15)
    reading_cadence: timedelta = timedelta(minutes=5)
    lookback: timedelta = timedelta(days=2)
    alert_window: timedelta = timedelta(days=1)
    freshness: timedelta = timedelta(minutes=180)
    upload_age: timedelta = timedelta(minutes=15)
    max_silence: timedelta = timedelta(minutes=30)

    def __post_init__(self) -> None:
        if (
            self.reading_cadence <= timedelta(0)
            or timedelta(hours=1) % self.reading_cadence
        ):
            raise ValueError(
                f"an hour must hold a whole number of readings, not one per {self.reading_cadence}"
            )

    @classmethod
    def from_toml(cls, text: str) -> "Rules":
        """Parse overrides of the default rules from TOML. Durations are given in minutes."""
        overrides = tomllib.loads(text)
        field_types = {field.name: type(field.default) for field in fields(cls)}
        if unknown_keys := sorted(overrides.keys() - field_types.keys()):
            raise ValueError(f"there is no rule {', '.join(unknown_keys)}")

        def cast_override(name: str) -> object:
            return (
                timedelta(minutes=overrides[name])
                if field_types[name] is timedelta
                else field_types[name](overrides[name])
            )

        return cls(**{name: cast_override(name) for name in overrides})

    @property
    def readings_per_hour(self) -> int:
        """Expected number of readings per hour from a healthy device."""
        return timedelta(hours=1) // self.reading_cadence


DEFAULT_RULES = Rules()
