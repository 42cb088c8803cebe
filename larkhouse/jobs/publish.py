"""Publish the dashboard datasets and the status page metrics.

The dashboard uses blue-green deployment. Each build is written to the inactive folder, and the
``current`` pointer file switches to it only after every output is complete.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larkhouse.operators.frames import count_rows
from larkhouse.plans import dashboard
from larkhouse.session import map_concurrently
from larkhouse.sources import files
from larkhouse.sources.scratch import scratch_scope
from larkhouse.sources.tables import Table, export_parquet, require_non_empty

log = logging.getLogger(__name__)


def publish_dashboard(
    facts: DataFrame,
    enriched: DataFrame,
    alerts: DataFrame,
    folder: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Publish three extracts and ten panels together, and return the ``row_count`` of each written output.

    The panels are computed from the extracts, so all outputs reflect the same snapshot of the gold layer.
    """
    spark = facts.sparkSession
    target_slot = (
        "green"
        if files.read_small_file(spark, f"{folder}/current") == "blue"
        else "blue"
    )

    def write_outputs(
        builders: Mapping[str, Callable[[], DataFrame]],
    ) -> dict[str, DataFrame]:
        return map_concurrently(
            spark,
            builders,
            lambda name: export_parquet(
                builders[name](), f"{folder}/{target_slot}", name
            ),
        )

    with scratch_scope(spark):
        extracts = write_outputs(
            {
                "gold_detection_facts": lambda: facts,
                "gold_enriched_detections": lambda: enriched,
                "alerts_extract": partial(dashboard.alerts_extract, alerts),
            }
        )
        panels = write_outputs(_get_panel_builders(*extracts.values(), start, end))
    files.write_note(spark, f"{folder}/current", target_slot)
    log.info("published the dashboard in %s/%s", folder, target_slot)
    return count_rows(extracts | panels).withColumnRenamed("name", "output_name")


def get_latest_published_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder of the latest complete build, which contains one ``<name>.parquet`` per output."""
    active_slot = files.read_small_file(spark, f"{folder}/current")
    if not active_slot:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return f"{folder}/{active_slot}"


def publish_headline(
    facts: DataFrame, readings: DataFrame, folder: str, zone_label: str
) -> DataFrame:
    """Store the status page's figures as ``<folder>/headline_stats``. Without data it raises and keeps the old ones."""

    def require_data(written: DataFrame) -> None:
        require_non_empty(
            written.dropna(), "the fact table, or the table of timed readings,"
        )

    metrics = dashboard.headline_stats(facts, readings, zone_label)
    return Table(
        facts.sparkSession, f"{folder}/headline_stats", metrics.schema
    ).replace(metrics, audit=require_data)


def _get_panel_builders(
    facts: DataFrame,
    enriched: DataFrame,
    alerts: DataFrame,
    start: date | None,
    end: date | None,
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "visitor_log": partial(dashboard.visitor_log, facts),
        "summary_stats": partial(dashboard.summary_stats, facts),
        "date_bounds": partial(dashboard.date_bounds, facts),
        "latest_alerts": partial(dashboard.latest_alerts, alerts),
        "tier_breakdown": partial(dashboard.tier_breakdown, facts, start, end),
        "top_species": partial(dashboard.top_species, facts, start, end),
        "hourly_activity": partial(dashboard.hourly_activity, facts, start, end),
        "species_hour_heatmap": partial(
            dashboard.species_hour_heatmap, facts, start, end
        ),
        "species_with_readings": partial(dashboard.species_with_readings, enriched),
        "sensor_scatter": partial(dashboard.sensor_scatter, enriched, start, end),
    }
