"""Schemas of all input and stored tables. All timestamps are naive: UTC upstream of gold, local time in gold."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
TIME = TimestampNTZType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Return a schema with the fields of ``bases``, followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RAW_DETECTION_FIELDS = build_schema(
    detected_at=BIGINT,
    label_id=BIGINT,
    confidence=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    clip_name=STRING,
    processing_time_ms=BIGINT,
    unlikely=INT,
)

# Tables in the device database files.
DEVICE_DETECTIONS = build_schema(build_schema(id=BIGINT), _RAW_DETECTION_FIELDS)
DEVICE_TELEMETRY = build_schema(
    recorded_at=STRING, temperature_c=DOUBLE, humidity_pct=DOUBLE, pressure_hpa=DOUBLE
)
LABELS = build_schema(id=BIGINT, scientific_name=STRING)

# Bronze tables and the hub's other inputs.
DETECTIONS = build_schema(
    build_schema(id=BIGINT, device_id=BIGINT), _RAW_DETECTION_FIELDS, received_at=TIME
)
RAW_TELEMETRY = build_schema(
    build_schema(device_id=BIGINT), DEVICE_TELEMETRY, received_at=TIME
)
NAME_LIST = build_schema(scientific_name=STRING, common_name=STRING)
TAXONOMY_PAYLOADS = build_schema(fetch_id=BIGINT, fetched_at=TIME, body=STRING)
UPLOADS = build_schema(
    upload_id=BIGINT,
    device_id=BIGINT,
    dataset=STRING,
    modified_at=TIME,
    content=BinaryType(),
)
EXPECTED_UPLOADS = build_schema(device_id=BIGINT, dataset=STRING)
BACKUP_MANIFEST = build_schema(
    path=STRING, device_id=BIGINT, dataset=STRING, stamp=STRING, size_bytes=BIGINT
)

_SILVER_DETECTION_FIELDS = build_schema(
    confidence_score=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    audio_clip_name=STRING,
    processing_time_ms=BIGINT,
)
_SPECIES_FIELDS = build_schema(common_name=STRING, scientific_name=STRING)
_GOLD_ID_FIELDS = build_schema(detection_id=BIGINT, device_id=BIGINT, detected_at=TIME)
SENSOR_FIELDS = build_schema(
    enclosure_temp_f=DOUBLE, enclosure_humidity_pct=DOUBLE, pressure_hpa=DOUBLE
)

# Silver and gold tables.
SILVER_DETECTIONS = build_schema(
    build_schema(detection_id=BIGINT, device_id=BIGINT, detected_at_utc=TIME),
    _SPECIES_FIELDS,
    _SILVER_DETECTION_FIELDS,
    is_unlikely=INT,
)
SILVER_TELEMETRY = build_schema(
    build_schema(device_id=BIGINT, recorded_at_utc=TIME, enclosure_temp_c=DOUBLE),
    SENSOR_FIELDS,
)
DETECTION_FACTS = build_schema(
    _GOLD_ID_FIELDS, _SPECIES_FIELDS, _SILVER_DETECTION_FIELDS, confidence_tier=STRING
)
ENRICHED_DETECTIONS = build_schema(
    _GOLD_ID_FIELDS,
    _SPECIES_FIELDS,
    build_schema(confidence_score=DOUBLE, confidence_tier=STRING),
    SENSOR_FIELDS,
)
NEW_SPECIES_ALERTS = build_schema(
    _GOLD_ID_FIELDS,
    scientific_name=STRING,
    common_name=STRING,
    confidence_score=DOUBLE,
    alert_type=STRING,
    alert_message=STRING,
)


@dataclass(frozen=True)
class MergeKey:
    """The key used to match rows when merging a batch into a table.

    Attributes:
        column: ID or timestamp column that identifies a row within a sender's data.
        sender: Columns that identify a row's sender. Each sender's batch is evaluated independently.
        newest: Timestamp column used to pick the latest of several incoming versions of a row.
        repeats: Whether the target table may contain duplicate keys.
        block: Two expressions over ``column``: the ID of a small block of adjacent keys, and a key's offset (0 to 63).
            A large merge uses them to skip unchanged blocks. The choice affects performance, not correctness.
    """

    column: str
    sender: tuple[str, ...] = ()
    newest: str | None = None
    repeats: bool = False
    block: tuple[str, str] | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of the composite key."""
        return (*self.sender, self.column)


_ID_BLOCK_EXPRS = ("shiftright(id, 3)", "int(id & 7)")
_HOUR_BLOCK_EXPRS = (
    "left(recorded_at, 13)",
    "try_cast(substr(recorded_at, 15, 2) AS int)",
)

DEVICE_KEY_COLUMNS = ("device_id",)
DETECTION_KEY = MergeKey(
    "id", DEVICE_KEY_COLUMNS, newest="received_at", block=_ID_BLOCK_EXPRS
)
READING_KEY = MergeKey(
    "recorded_at",
    DEVICE_KEY_COLUMNS,
    newest="received_at",
    repeats=True,
    block=_HOUR_BLOCK_EXPRS,
)
GOLD_KEY = MergeKey("detection_id", DEVICE_KEY_COLUMNS)
