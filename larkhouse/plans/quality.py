"""Data quality tests for each layer, and validation reports for raw data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from larkhouse.functions.measurements import TIERS, confidence_tier
from larkhouse.functions.sql import literal
from larkhouse.operators import checks
from larkhouse.operators.contracts import check_contract
from larkhouse.operators.frames import union_by_name, with_columns
from larkhouse.operators.lookups import broadcast_if_small
from larkhouse.operators.parity import Parity, check_parity, fingerprint
from larkhouse.plans.gold import is_accepted
from larkhouse.plans.models import Models
from larkhouse.schemas import DEVICE_KEY_COLUMNS, SENSOR_FIELDS
from larkhouse.sources.literals import create_local_df

# Validation rules for raw detections, mapped to the predicate that identifies a violation.
_DETECTION_RULES = {
    "null_time": "detected_at IS NULL",
    "null_label": "label_id IS NULL",
    "null_confidence": "confidence IS NULL",
    "unknown_label": "label_id IS NOT NULL AND known_label IS NULL",
    "confidence_range": "confidence NOT BETWEEN 0 AND 1",
    "flag_value": "unlikely NOT IN (0, 1)",
}

# The merge or lookup key of each delivered table, and the columns that scope its uniqueness.
_DELIVERY_KEYS = {
    "detections_export": ("id", DEVICE_KEY_COLUMNS),
    "telemetry_export": ("recorded_at", DEVICE_KEY_COLUMNS),
    "taxonomy": ("lower(scientific_name)", ()),
    "species_common_names": ("scientific_name", ()),
}


@dataclass(frozen=True)
class Suite:
    """Data tests and the models they run against. Combine suites from different layers with ``+``."""

    models: dict[str, DataFrame | checks.View]
    tests: list[checks.Check]

    def __add__(self, other: "Suite") -> "Suite":
        return Suite(self.models | other.models, self.tests + other.tests)

    def results(self) -> DataFrame:
        """Count each test's failures."""
        return checks.run_checks(self.models, self.tests)

    def failures_per_device(self) -> DataFrame:
        """Run the tests per device and return one row per device and failed test."""
        return (
            checks.run_checks(self.models, self.tests, DEVICE_KEY_COLUMNS)
            .filter("NOT passed")
            .drop("passed")
        )


def build_staging_suite(models: Models, as_of: datetime | None) -> Suite:
    """Build the staging test suite. The freshness check is time-dependent, so it is skipped without ``as_of``."""
    tests = [
        *_key_checks("stage_detections", "raw_id"),
        *_not_null_checks("stage_detections", "detected_at_utc", "common_name"),
        *_not_null_checks("stage_telemetry", "recorded_at_utc", "enclosure_temp_f"),
    ]
    if as_of is not None:
        tests.append(
            checks.freshness(
                "stage_telemetry",
                "recorded_at_utc",
                as_of,
                models.rules.freshness,
                DEVICE_KEY_COLUMNS,
            )
        )
    return Suite(
        {
            "stage_detections": models.staged_detections,
            "stage_telemetry": models.silver_telemetry,
        },
        tests,
    )


def build_silver_suite(detections: DataFrame, telemetry: DataFrame) -> Suite:
    """Build the test suite for both silver tables."""
    tests = [
        *_key_checks("silver_detections", "detection_id"),
        *_not_null_checks("silver_detections", "detected_at_utc", "scientific_name"),
        *_not_null_checks("silver_telemetry", "recorded_at_utc"),
    ]
    return Suite(
        {"silver_detections": detections, "silver_telemetry": telemetry}, tests
    )


def build_gold_suite(facts: DataFrame, enriched: DataFrame, alerts: DataFrame) -> Suite:
    """Build the test suite for the three gold tables."""
    models = {
        "gold_detection_facts": facts,
        "gold_enriched_detections": enriched,
        "gold_new_species_alerts": alerts,
    }
    facts_table, enriched_table, alerts_table = models
    tests = [
        *_key_checks(facts_table, "detection_id"),
        *_not_null_checks(facts_table, "confidence_score", "confidence_tier"),
        checks.accepted_values(facts_table, "confidence_tier", TIERS),
        checks.in_range(facts_table, "confidence_score", 0.0, 1.0),
        *_key_checks(enriched_table, "detection_id"),
        *_not_null_checks(
            enriched_table, "detected_at", "common_name", "confidence_tier"
        ),
        checks.accepted_values(enriched_table, "confidence_tier", TIERS),
        checks.relationship(
            enriched_table,
            "detection_id",
            facts_table,
            "detection_id",
            DEVICE_KEY_COLUMNS,
        ),
        *_key_checks(alerts_table, "detection_id"),
        *_not_null_checks(alerts_table, "confidence_score"),
    ]
    return Suite(models, tests)


def combine_suites(staging: Suite, silver: Suite, gold: Suite) -> Suite:
    """Combine the suites of all layers and add a check that the session time zone is UTC."""
    spark = next(iter(staging.models.values())).sparkSession
    return staging + silver + gold + Suite({}, [checks.session_is_utc(spark)])


def build_lineage_suite(models: Models, as_of: datetime) -> Suite:
    """Build a test suite for all layers of unmaterialized models, without recomputing each layer from bronze.

    Staging, silver and the facts match row by row in every tested column, so they and the enriched rows are
    defined as views of one DataFrame, which is grouped once by device and id.
    """
    rules = models.rules
    silver = models.silver_detections
    readings = models.silver_telemetry
    base_suite = combine_suites(
        build_staging_suite(models, as_of),
        build_silver_suite(silver, readings),
        build_gold_suite(models.facts, models.enriched, models.alerts(as_of)),
    )
    tier = confidence_tier("confidence_score", rules.high_score, rules.medium_score)
    is_fact = f"{is_accepted(rules)} <=> true"
    combined = union_by_name(
        [
            with_columns(
                silver, raw_id="detection_id", confidence_tier=tier, is_fact=is_fact
            ),
            models.enriched,
        ]
    )
    shared_views = {
        "stage_detections": checks.View(
            combined, "is_fact IS NOT NULL", {"raw_id": "detection_id"}
        ),
        "silver_detections": checks.View(combined, "is_fact IS NOT NULL"),
        "gold_detection_facts": checks.View(combined, "is_fact"),
        "gold_enriched_detections": checks.View(combined, "is_fact IS NULL"),
    }
    return base_suite + Suite(shared_views, [])


def find_rule_violations(detections: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per raw detection and violated rule, in one pass."""
    known_labels = labels.selectExpr("id AS label_id", "true AS known_label")
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in _DETECTION_RULES.items()
    )
    return (
        detections.join(broadcast_if_small(known_labels), "label_id", "left")
        .selectExpr("id", "device_id", f"explode(array({violations_sql})) AS rule_name")
        .filter("rule_name IS NOT NULL")
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the duplicate keys in both exports and both name lookups. More than one version indicates a conflict."""
    return union_by_name(
        checks.repeated_keys(tables[name], key, group_cols).selectExpr(
            f"{literal(name)} AS table_name",
            *group_cols,
            "string(key_value) AS key_value",
            "copies",
            "versions",
        )
        for name, (key, group_cols) in _DELIVERY_KEYS.items()
    )


def check_schema_contract(
    candidates: Mapping[str, DataFrame], expected_schema: StructType
) -> DataFrame:
    """Compare each candidate's column names and types with the expected schema. No rows are read."""
    spark = next(iter(candidates.values())).sparkSession
    rows = [
        (name, *result)
        for name, df in candidates.items()
        for result in check_contract(df.schema, expected_schema)
    ]
    report_schema = "candidate string, column_name string, declared_type string, actual_type string, status string"
    return create_local_df(spark, rows, report_schema)


def fingerprint_enriched(
    enriched: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fingerprint the columns an incremental run can change: detection ids, timestamps and sensor readings."""
    return fingerprint(
        enriched, ["detection_id", "detected_at", *SENSOR_FIELDS.names], group_cols
    )


def check_facts_parity(left: DataFrame, right: DataFrame) -> Parity:
    """Compare two builds of the fact table by day, using checksums of the ids and confidence scores."""
    checksums = {
        "id_checksum": "CAST(detection_id AS decimal(28,0))",
        "confidence_checksum": "CAST(try_cast(rint(confidence_score * 1E9) AS bigint) AS decimal(28,0))",
    }
    return check_parity(left, right, "to_date(detected_at)", checksums)


def _not_null_checks(model: str, *columns: str) -> list[checks.Check]:
    return [checks.not_null(model, column) for column in columns]


def _key_checks(model: str, column: str) -> list[checks.Check]:
    """Return not-null and per-device uniqueness checks, since each device assigns its own detection ids."""
    return [
        checks.not_null(model, column),
        checks.unique(model, column, within=DEVICE_KEY_COLUMNS),
    ]
