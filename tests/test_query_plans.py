"""Tests for the physical plan properties that queries rely on at scale."""

import re
from datetime import date

import pytest

from larkhouse.jobs.warehouse import Warehouse
from larkhouse.queries import audits, dashboard, health, loads, metrics, models, quality
from larkhouse.queries.common import open_models
from tests.support import assert_same_rows, load_duckdb


@pytest.fixture
def plan(spark, sample, capsys):
    def explain(query):
        query(spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan_text, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (models.stage_detections, 0),
        (quality.detection_rule_violations, 0),
        (dashboard.visitor_log_search, 0),
        (dashboard.top_species, 1),
        (health.telemetry_freshness, 1),
        (loads.dedupe_detection_export, 1),
        (audits.nearest_reading, 1),
        (audits.readings_in_band, 2),
    ],
)
def test_query_limits_shuffles_and_avoids_cross_joins_and_python_udfs(
    plan, query, shuffles
):
    plan_text = plan(query)
    assert count_operators(plan_text, "Exchange") <= shuffles
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan_text
    )


def test_quality_filters_are_pushed_down_and_columns_are_pruned(plan):
    plan_text = plan(dashboard.tier_breakdown)
    assert (
        "GreaterThanOrEqual(confidence,0.3)" in plan_text
        and "EqualTo(unlikely,0)" in plan_text
    )
    assert "clip_name" not in plan_text


def get_pushed_filters(plan_text):
    return " ".join(re.findall("PushedFilters: .*", plan_text))


@pytest.mark.parametrize(
    "query",
    [
        dashboard.tier_breakdown,
        dashboard.top_species,
        dashboard.hourly_activity,
        dashboard.species_hour_heatmap,
        dashboard.sensor_scatter_grid,
        dashboard.alerts_extract,
    ],
)
def test_date_filter_is_pushed_down_to_raw_detections_scan(plan, query):
    assert re.search(
        r"GreaterThanOrEqual\(detected_at,17\d{8}\)", get_pushed_filters(plan(query))
    )


def test_reading_and_tier_filters_are_pushed_below_time_join(plan):
    assert "GreaterThanOrEqual(recorded_at,2026-08" in get_pushed_filters(
        plan(dashboard.sensor_scatter)
    )
    assert "GreaterThanOrEqual(confidence,0.5)" in get_pushed_filters(
        plan(metrics.metrics_by_date_hour)
    )


@pytest.mark.parametrize("day", [date(2026, 10, 31), date(2026, 11, 1)])
def test_date_filter_agrees_on_raw_and_stored_rows_at_dst_transition(
    spark, awkward, tmp_path, capsys, day
):
    unfiltered_models = open_models(spark, awkward)
    warehouse = Warehouse(spark, tmp_path)
    expected_df = warehouse.enriched.replace(unfiltered_models.enriched).where(
        f"string(detected_at) LIKE '{day}%'"
    )
    stored_df = warehouse.between(warehouse.enriched, day, day)
    stored_df.explain("formatted")
    assert (
        f"GreaterThanOrEqual(detected_at,{day}"
        in get_pushed_filters(capsys.readouterr().out)
        and not expected_df.isEmpty()
    )
    assert_same_rows(stored_df, expected_df)
    assert_same_rows(unfiltered_models.between(day, day).enriched, expected_df)


def test_data_quality_checks_share_scans(plan):
    scanned_tables = re.findall(
        r"Location: .*/(\w+)\.parquet", plan(quality.data_test_suite)
    )
    assert (
        0 < scanned_tables.count("detections") <= 4
        and scanned_tables.count("raw_telemetry") <= 2
    )


def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search(r"rank\(.*\), 1, Partial", plan(models.device_first_sightings))
    assert "row_number(), 1, Partial" in plan(loads.snapshot_diff)


def test_reading_timestamp_is_parsed_once(plan):
    assert plan(metrics.metrics_by_species).count("RLIKE") == 1


def test_heatmap_scans_facts_once(spark, sample, capsys):
    heatmap_df = dashboard.species_hour_heatmap(spark, sample)
    heatmap_df.collect()
    heatmap_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("confidence:double") == 1


def test_results_are_unchanged_without_broadcast_joins(
    spark, awkward, as_if_large, capsys
):
    result_df = metrics.metrics_by_species(spark, awkward)
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    with load_duckdb(awkward) as db:
        assert_same_rows(result_df, db.sql(metrics.METRICS_BY_SPECIES_SQL))
        assert_same_rows(
            loads.merge_telemetry(spark, awkward), db.sql(loads.MERGED_READINGS_SQL)
        )
