"""Tests for refresh and build jobs: persisted outputs and behaviour on interruption."""

import re
from pathlib import Path

import pytest
from larkhouse.jobs import drills
from larkhouse.plans.models import Models
from larkhouse.queries.common import LAST_LOAD
from larkhouse.sources.inputs import Inputs
from larkhouse.sources.tables import read_table
from tests.support import collect_sorted_rows, write_inputs


def delivery(input_dir, detections, readings):
    lookup_tables = {
        "taxonomy": [("aus bus", "Lark")],
        "species_common_names": [("cus dus", "Wren")],
    }
    event_tables = {"detections_export": detections, "telemetry_export": readings}
    return write_inputs(
        input_dir, species_labels=[(1, "Aus bus")], **lookup_tables, **event_tables
    )


def test_rerun_check_persists_only_data_test_results(spark, awkward, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    drills.verify_incremental_rerun(
        spark, Models(Inputs(spark, awkward)), LAST_LOAD, tmp_path
    )
    assert set(checkpoint_dir.iterdir()) == paths_before

    test_names = [
        name
        for (name,) in collect_sorted_rows(
            read_table(spark, f"{tmp_path}/rerun_data_tests").select("test_name")
        )
    ]
    assert len(test_names) == 28 and "freshness" not in test_names
