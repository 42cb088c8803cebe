"""In-process CLI tests using data from a single healthy station."""

import pytest

from larkhouse import cli
from larkhouse.commands import discover_queries
from tests.support import (
    DETECTIONS_DDL,
    LABELS_DDL,
    TELEMETRY_DDL,
    at,
    make_sqlite_database,
    make_detection,
    to_epoch_seconds,
    make_reading,
    collect_sorted_rows,
    write_inputs,
)

AS_OF = "--as-of=2026-10-05T08:00-05:00"


@pytest.fixture
def inputs(tmp_path):
    species_names = [("aus bus", "Lark")]
    input_dir = write_inputs(
        tmp_path / "in",
        detections_export=[
            make_detection(1, "2026-10-05 12:00"),
            make_detection(2, "2026-09-01 12:00"),
        ],
        telemetry_export=[make_reading("2026-10-05T12:01:00Z")],
        species_labels=[(1, "Aus bus")],
        taxonomy=species_names,
        species_common_names=species_names,
        taxonomy_payloads=[
            (1, at("2026-10-04"), '[{"sciName": "Aus bus", "comName": "Skylark"}]')
        ],
        snapshot_files=[
            (
                1,
                9,
                "telemetry",
                at("2026-10-05 13:00"),
                make_sqlite_database({TELEMETRY_DDL: [(None, 10, 1, 1)]}),
            )
        ],
        expected_snapshots=[(9, "telemetry")],
    )
    return f"--inputs={input_dir}"


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments, status=0):
        assert cli.main(arguments) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_pipeline_runs_end_to_end(run, inputs, tmp_path):
    warehouse = f"--warehouse={tmp_path}/warehouse"
    output = f"--output={tmp_path}/out"
    assert "|detections|1|accepted|2|0|2|0|0|2|" in run(
        "load-bronze", inputs, warehouse
    )
    run("build", warehouse, AS_OF)
    run("check-data", warehouse, AS_OF)
    run("check-data", warehouse, "--as-of=2026-10-06", status=cli.EXIT_REJECTED)

    by_species = (
        "--by",
        "species",
        "--measures",
        "detection_count",
        "avg_enclosure_temp_f",
    )
    assert "|Lark|1|68.0|" in run(
        "metrics", warehouse, "--start=2026-10-01", *by_species
    )
    assert "|2|" in run("sql", warehouse, "SELECT count(*) FROM gold_detection_facts")
    assert "2026-10-0507:00CT" in run("status", warehouse, output)
    assert "|detections|20261005_130000|2|2|true|" in run(
        "backup", warehouse, output, AS_OF
    )
    assert "|detections|2|" in run(
        "restore-bronze",
        f"--warehouse={tmp_path}/restored",
        f"--backups={tmp_path}/out",
    )
    recovered = f"{tmp_path}/recovered"
    assert "|gold_detection_facts|2|" in run(
        "recover", f"--warehouse={recovered}", f"--backups={tmp_path}/out", AS_OF
    )
    assert "|0|0|true|" in run(
        "check-parity", warehouse, f"--rebuilt={recovered}", output
    )
    run(
        "restore-bronze",
        warehouse,
        f"--backups={tmp_path}/nowhere",
        status=cli.EXIT_REJECTED,
    )


def test_builds_warehouse_from_synced_uploads(run, inputs, tmp_path):
    assert "|telemetry|synced|1|" in run(
        "sync-uploads", inputs, f"--output={tmp_path}/copies", AS_OF
    )
    warehouse = f"--warehouse={tmp_path}/warehouse"
    run("build-from-copies", warehouse, f"--copies={tmp_path}/copies")
    assert "|9|50.0|" in run(
        "sql", warehouse, "SELECT device_id, enclosure_temp_f FROM silver_telemetry"
    )


def test_single_device_build_applies_custom_rules(run, tmp_path):
    timestamps = ("2026-08-16 12:00", "2026-10-05 12:00")
    detections = [
        (i, to_epoch_seconds(ts), 1, 0.2, None, None, None, None, 0)
        for i, ts in enumerate(timestamps)
    ]
    contents = {
        "detections/1.db": make_sqlite_database(
            {DETECTIONS_DDL: detections, LABELS_DDL: [(1, "Aus bus")]}
        ),
        "telemetry/1.db": make_sqlite_database(
            {TELEMETRY_DDL: [("2026-08-16T12:40:00Z", 10, 1, 1)]}
        ),
        "names.csv": b"scientific_name,common_name\naus bus,Lerke\n",
        "rules.toml": b'zone = "Europe/Oslo"\nmin_score = 0.1\nreading_tolerance = 60\nexcluded_dates = [2026-10-05]',
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    warehouse = f"--warehouse={tmp_path}/warehouse"
    run("load-names", warehouse, "taxonomy", f"{tmp_path}/names.csv")
    run(
        "build-from-copies",
        warehouse,
        f"--copies={tmp_path}",
        f"--rules={tmp_path}/rules.toml",
    )
    stdout = run(
        "sql",
        warehouse,
        "SELECT detected_at, common_name, enclosure_temp_f FROM gold_enriched_detections",
    )
    assert "|2026-08-1614:00:00|Lerke|50.0|" in stdout and "2026-10-05" not in stdout


def test_error_message_names_unknown_rule(tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("min_scor = 0.1")
    with pytest.raises(SystemExit):
        cli.main(["build", f"--warehouse={tmp_path}", f"--rules={tmp_path}/rules.toml"])
    assert "there is no rule min_scor" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["publish", "backup", "check-rerun"])
def test_rejects_missing_warehouse_before_writing(run, tmp_path, command):
    run(
        command,
        f"--warehouse={tmp_path}/typo",
        f"--output={tmp_path}/out",
        status=cli.EXIT_REJECTED,
    )
    assert not list(tmp_path.iterdir())


def test_ingestion_and_maintenance_commands_run(run, inputs, tmp_path):
    warehouse = f"--warehouse={tmp_path}/warehouse"
    output = f"--output={tmp_path}/out"
    assert "|ok|1|" in run("quarantine-uploads", inputs, output)
    assert "|9|raw_telemetry|1|exported|1|" in run("export-uploads", inputs, output)
    assert "|ausbus|Skylark|" in run("update-taxonomy", inputs, output)
    assert "|detections|replaced|0|2|" in run("reload-bronze", inputs, warehouse)
    assert "Skylark" in run(
        "load-names", warehouse, "taxonomy", f"{tmp_path}/out/taxonomy_csv"
    )
    run("upsert-detections", inputs, warehouse)
    assert "|7|0|0|0|2|0|0|" in run("merge-detections", inputs, warehouse, "--run-no=7")
    run("compact", warehouse)
    run("upsert-detections", inputs, warehouse, "--buckets=2", status=cli.EXIT_REJECTED)
    assert "|missing|2|" in run("check-drift", warehouse)


def test_backfills_stream(run, inputs, tmp_path):
    assert "2026-10-0512:01:00" in run(
        "stream", "dedupe", inputs, f"--output={tmp_path}/stream", "--backfill"
    )


def test_query_command_saves_result_and_rejects_unknown_query(
    spark, run, inputs, tmp_path
):
    run("query", "snapshot_age_check", inputs, AS_OF, f"--save-to={tmp_path}")
    saved_df = spark.read.parquet(f"{tmp_path}/snapshot_age_check.parquet")
    assert collect_sorted_rows(saved_df) == [
        (9, "telemetry", at("2026-10-05 13:00"), 0, "fresh")
    ]
    run("query", "no_such_query", inputs, status=cli.EXIT_REJECTED)


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())
