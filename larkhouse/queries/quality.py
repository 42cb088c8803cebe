"""Data tests, schema contracts, checksums and parity checks."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larkhouse.operators.filters import outside_dates
from larkhouse.plans import gold, quality
from larkhouse.plans.models import Models
from larkhouse.queries.common import LAST_LOAD, open_inputs, open_models
from larkhouse.queries.health import STALE_SENSORS_SQL
from larkhouse.queries.models import (
    DETECTION_FACTS_SQL,
    ENRICHED_DETECTIONS_SQL,
    LOCAL_TIME_SQL,
    NEW_SPECIES_ALERTS_SQL,
    SILVER_DETECTIONS_SQL,
    SILVER_TELEMETRY_SQL,
    STAGED_DETECTIONS_SQL,
)
from larkhouse.schemas import DETECTION_FACTS
from larkhouse.sources.scratch import new_scratch_path
from larkhouse.sources.tables import export_parquet

log = logging.getLogger(__name__)


def data_test_suite(
    spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD
) -> DataFrame:
    """Run the 29 data tests on the staging, silver and gold models and return the failure count for each."""
    return quality.build_lineage_suite(open_models(spark, folder), as_of).results()


DATA_TESTS_SQL = f"""
WITH staged AS ({STAGED_DETECTIONS_SQL}), silver AS ({SILVER_DETECTIONS_SQL}), readings AS ({SILVER_TELEMETRY_SQL}),
     facts AS ({DETECTION_FACTS_SQL}), enriched AS ({ENRICHED_DETECTIONS_SQL}), alerts AS ({NEW_SPECIES_ALERTS_SQL}),
     ids AS (SELECT 'stage_detections' AS model, 'raw_id' AS column_name, raw_id AS id FROM staged
             UNION ALL SELECT 'silver_detections', 'detection_id', detection_id FROM silver
             UNION ALL SELECT 'gold_detection_facts', 'detection_id', detection_id FROM facts
             UNION ALL SELECT 'gold_enriched_detections', 'detection_id', detection_id FROM enriched
             UNION ALL SELECT 'gold_new_species_alerts', 'detection_id', detection_id FROM alerts),
     empty_cells AS (
         SELECT 'stage_detections' AS model, count(*) - count(COLUMNS(['raw_id', 'detected_at_utc', 'common_name']))
         FROM staged
         UNION ALL BY NAME SELECT 'stage_telemetry' AS model,
             count(*) - count(COLUMNS(['recorded_at_utc', 'enclosure_temp_f'])) FROM readings
         UNION ALL BY NAME SELECT 'silver_detections' AS model,
             count(*) - count(COLUMNS(['detection_id', 'detected_at_utc', 'scientific_name'])) FROM silver
         UNION ALL BY NAME SELECT 'silver_telemetry' AS model,
             count(*) - count(COLUMNS(['recorded_at_utc'])) FROM readings
         UNION ALL BY NAME SELECT 'gold_detection_facts' AS model,
             count(*) - count(COLUMNS(['detection_id', 'confidence_score', 'confidence_tier'])) FROM facts
         UNION ALL BY NAME SELECT 'gold_enriched_detections' AS model,
             count(*) - count(COLUMNS(['detection_id', 'detected_at', 'common_name', 'confidence_tier'])) FROM enriched
         UNION ALL BY NAME SELECT 'gold_new_species_alerts' AS model,
             count(*) - count(COLUMNS(['detection_id', 'confidence_score'])) FROM alerts),
     not_null AS (UNPIVOT empty_cells ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
SELECT *, failures = 0 AS passed FROM (
    SELECT model, column_name, 'not_null' AS test_name, failures FROM not_null
    UNION ALL SELECT model, column_name, 'unique',
        (SELECT count(*) FROM (SELECT id FROM ids WHERE ids.model = tested.model GROUP BY id HAVING count(id) > 1))
        FROM not_null tested WHERE column_name LIKE '%id'
    UNION ALL SELECT 'gold_detection_facts', 'confidence_tier', 'accepted_values', count(*)
        FROM facts WHERE confidence_tier NOT IN ('High', 'Medium', 'Low')
    UNION ALL SELECT 'gold_enriched_detections', 'confidence_tier', 'accepted_values', count(*)
        FROM enriched WHERE confidence_tier NOT IN ('High', 'Medium', 'Low')
    UNION ALL SELECT 'gold_enriched_detections', 'detection_id', 'relationships', count(*)
        FROM enriched ANTI JOIN facts USING (detection_id)
    UNION ALL SELECT 'gold_detection_facts', 'confidence_score', 'range', count(*)
        FROM facts WHERE confidence_score NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'stage_telemetry', 'recorded_at_utc', 'freshness', count(*) FROM ({STALE_SENSORS_SQL})
    UNION ALL SELECT 'session', 'time_zone', 'utc', 0)"""


def detection_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report raw detections with a null required value, an unknown label, or an out-of-range score or flag."""
    inputs = open_inputs(spark, folder)
    return quality.find_rule_violations(inputs["detections"], inputs["species_labels"])


RULE_VIOLATIONS_SQL = """
SELECT id, device_id, 'null_time' AS rule_name FROM detections WHERE detected_at IS NULL
UNION ALL SELECT id, device_id, 'null_label' FROM detections WHERE label_id IS NULL
UNION ALL SELECT id, device_id, 'null_confidence' FROM detections WHERE confidence IS NULL
UNION ALL SELECT id, device_id, 'unknown_label' FROM detections
    WHERE label_id IS NOT NULL AND label_id NOT IN (SELECT id FROM species_labels)
UNION ALL SELECT id, device_id, 'confidence_range' FROM detections WHERE confidence NOT BETWEEN 0 AND 1
UNION ALL SELECT id, device_id, 'flag_value' FROM detections WHERE unlikely NOT IN (0, 1)"""


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys in the exports and name lookup tables, with total and distinct row counts per key."""
    return quality.find_duplicate_keys(open_inputs(spark, folder))


DUPLICATE_KEYS_SQL = """
SELECT * FROM (
    SELECT 'detections_export' AS table_name, device_id, id::VARCHAR AS key_value,
           count(*) AS copies, count(DISTINCT whole_row) AS versions FROM detections_export whole_row GROUP BY ALL
    UNION ALL SELECT 'telemetry_export', device_id, recorded_at, count(*), count(DISTINCT whole_row)
        FROM telemetry_export whole_row GROUP BY ALL
    UNION ALL SELECT 'taxonomy', NULL, lower(scientific_name), count(*), count(DISTINCT whole_row)
        FROM taxonomy whole_row GROUP BY ALL
    UNION ALL SELECT 'species_common_names', NULL, scientific_name, count(*), count(DISTINCT whole_row)
        FROM species_common_names whole_row GROUP BY ALL)
WHERE key_value IS NOT NULL AND copies > 1"""


def gold_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the facts, silver detections and bronze files against the fact table's schema contract."""
    inputs = open_inputs(spark, folder)
    models = Models(inputs)
    candidates = {
        "gold_detection_facts": models.facts,
        "silver_detections": models.silver_detections,
        "detections": inputs.as_written("detections"),
    }
    return quality.check_schema_contract(candidates, DETECTION_FACTS)


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and order-independent checksum of the enriched table."""
    return quality.fingerprint_enriched(open_models(spark, folder).enriched)


def gold_parity_check(
    spark: SparkSession, folder: str, report_folder: str | None = None
) -> DataFrame:
    """Return fact rows that differ when microphone test days are excluded by local date instead of UTC date.

    Row counts and checksums for both sides are logged and written to ``parity_totals.parquet`` in ``report_folder``.
    """
    models = open_models(spark, folder)
    all_dates_df = gold.detection_facts(
        models.silver_detections, replace(models.rules, excluded_dates=())
    )
    local_date_facts_df = all_dates_df.filter(
        outside_dates("detected_at", models.rules.excluded_dates)
    )
    parity = quality.check_facts_parity(models.facts, local_date_facts_df)

    side_template = "IF({}, 'utc_dates', 'local_dates') AS side"
    totals_df = parity.totals.selectExpr(
        side_template.format("is_first"), "* EXCEPT (is_first)"
    )
    report_folder = report_folder or new_scratch_path(spark, "reports")
    for row in export_parquet(totals_df, report_folder, "parity_totals").collect():
        log.info("parity totals in %s: %s", report_folder, row.asDict())
    output_columns = (
        "detection_id",
        "device_id",
        "detected_at",
        "common_name",
        "confidence_score",
    )
    return parity.differences.selectExpr(
        side_template.format("surplus > 0"),
        *output_columns,
        "abs(surplus) AS extra_copies",
    )


FACTS_PARITY_SQL = f"""
SELECT if(detected_at::DATE IN ('2026-08-16', '2026-08-17'), 'utc_dates', 'local_dates') AS side,
       detection_id, device_id, detected_at, common_name, confidence_score, count(*) AS extra_copies
FROM (SELECT *, {LOCAL_TIME_SQL} AS detected_at FROM ({SILVER_DETECTIONS_SQL}))
WHERE confidence_score >= 0.3::DOUBLE AND is_unlikely = 0
  AND (detected_at::DATE IN ('2026-08-16', '2026-08-17')) != (detected_at_utc::DATE IN ('2026-08-16', '2026-08-17'))
GROUP BY ALL"""
