"""Bronze-to-silver type conversion, name lookup and cleaning. No rows are filtered, and timestamps stay in UTC."""

from pyspark.sql import DataFrame

from larkhouse import schemas
from larkhouse.functions.measurements import celsius_to_fahrenheit
from larkhouse.functions.text import normalize_name
from larkhouse.functions.times import epoch_to_utc, iso_to_utc
from larkhouse.plans.names import SpeciesNameLookups

_PASSTHROUGH_COLUMNS = (
    "confidence_score",
    "latitude",
    "longitude",
    "audio_clip_name",
    "processing_time_ms",
    "is_unlikely",
)


def standardize_detections(bronze: DataFrame) -> DataFrame:
    """Apply silver column names to raw detections and convert epoch times to UTC. Other columns pass through."""
    return bronze.selectExpr(
        "id AS detection_id",
        f"{epoch_to_utc('detected_at')} AS detected_at_utc",
        "confidence AS confidence_score",
        "clip_name AS audio_clip_name",
        "unlikely AS is_unlikely",
        "* EXCEPT (id, detected_at, confidence, clip_name, unlikely)",
    )


def standardize_readings(bronze: DataFrame) -> DataFrame:
    """Apply silver column names to raw readings and add UTC time and Fahrenheit columns. Other columns pass through.

    The sensor is inside the recorder's housing, so the ``enclosure_`` prefix distinguishes its values from weather data.
    """
    return bronze.selectExpr(
        f"{iso_to_utc('recorded_at')} AS recorded_at_utc",
        "temperature_c AS enclosure_temp_c",
        f"{celsius_to_fahrenheit('temperature_c')} AS enclosure_temp_f",
        "humidity_pct AS enclosure_humidity_pct",
        "* EXCEPT (temperature_c, humidity_pct)",
    )


def stage_detections(bronze: DataFrame, lookups: SpeciesNameLookups) -> DataFrame:
    """Standardize raw detections and look up their species names. The label's scientific name is left unchanged."""
    return lookups.add_every_name(standardize_detections(bronze)).selectExpr(
        "detection_id AS raw_id",
        "device_id",
        "detected_at_utc",
        "scientific_name",
        "common_name",
        *_PASSTHROUGH_COLUMNS,
    )


def clean_detections(staged: DataFrame) -> DataFrame:
    """Normalize the scientific name, so that labels differing in case or surrounding spaces map to one species."""
    scientific_name = f"{normalize_name('scientific_name')} AS scientific_name"
    return staged.selectExpr(
        "raw_id AS detection_id",
        "device_id",
        "detected_at_utc",
        "common_name",
        scientific_name,
        *_PASSTHROUGH_COLUMNS,
    )


def clean_telemetry(readings: DataFrame) -> DataFrame:
    """Select the silver columns from ``standardize_readings``. Rows with unparseable times are kept with a null time."""
    return readings.selectExpr(*schemas.SILVER_TELEMETRY.names)
