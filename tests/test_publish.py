"""Tests for publishing the dashboard and the status page."""

import pytest

from larkhouse import schemas
from larkhouse.errors import EmptySourceError
from larkhouse.jobs import publish
from larkhouse.plans import dashboard
from larkhouse.sources.literals import create_local_df, no_rows
from larkhouse.sources.tables import read_table
from tests.support import at, list_data_files, collect_sorted_rows

NOON = at("2026-10-05 12:00")


def facts(spark, row_count):
    rows = [
        (i, 1, NOON, "Lark", "aus bus", 0.9, None, None, None, None, "High")
        for i in range(row_count)
    ]
    return create_local_df(spark, rows, schemas.DETECTION_FACTS).coalesce(1)


def test_publish_keeps_last_build_on_failure_and_cleans_up_old_builds(
    spark, tmp_path, monkeypatch
):
    def publish_build(row_count):
        empty_dfs = (
            no_rows(spark, schema)
            for schema in (schemas.ENRICHED_DETECTIONS, schemas.NEW_SPECIES_ALERTS)
        )
        return publish.publish_dashboard(facts(spark, row_count), *empty_dfs, tmp_path)

    def read_published(name):
        return spark.read.parquet(
            f"{publish.get_latest_published_folder(spark, tmp_path)}/{name}.parquet"
        )

    publish_build(1)
    first_build_files = list_data_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(dashboard, "top_species", lambda *_: 1 / 0)
        publish_build(2)
    assert (
        read_published("summary_stats").first().total_detections
        == read_published("gold_detection_facts").count()
        == 1
    )

    publish_build(3)
    publish_build(4)
    assert read_published("visitor_log").count() == 4
    assert (
        read_published("sensor_scatter").columns[0] == "detection_id"
        and read_published("sensor_scatter").isEmpty()
    )
    assert not first_build_files & list_data_files(tmp_path)


def test_status_page_keeps_previous_stats_when_readings_have_no_timestamp(
    spark, tmp_path
):
    def publish_status(ts):
        readings_df = create_local_df(
            spark, [(1, ts, None, None, None, None)], schemas.SILVER_TELEMETRY
        )
        return publish.publish_headline(facts(spark, 1234), readings_df, tmp_path, "CT")

    expected = [
        (1234, 1, 1, "1,234", "1", "2026-10-05 12:00 CT", "2026-10-05 17:05 UTC")
    ]
    assert collect_sorted_rows(publish_status(at("2026-10-05 17:05:59"))) == expected
    with pytest.raises(EmptySourceError):
        publish_status(None)
    assert (
        collect_sorted_rows(read_table(spark, f"{tmp_path}/headline_stats")) == expected
    )
