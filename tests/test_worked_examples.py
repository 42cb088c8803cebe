"""Test reports on small inputs, with expected results derived by hand from the rules rather than by another query."""

from datetime import date

import pytest

from larkhouse.queries import audits, health, models, retention, streams
from tests.support import (
    assert_same_rows,
    at,
    make_detection,
    make_reading,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_inputs(tmp_path, **tables))


def test_outage_loss_sums_hourly_detection_rate_over_missing_readings(run):
    readings = [
        make_reading(f"2026-10-{ts}:00")
        for ts in ("05 10:45", "05 10:50", "05 11:55", "05 11:55")
    ]
    detections = [
        make_detection(i, f"2026-10-{ts}")
        for i, ts in enumerate(("04 10:00", "05 11:20", "05 11:55", "04 11:00"))
    ]
    detections.append(make_detection(9, "2026-10-05 11:21", unlikely=1))
    result_df = run(
        health.outage_lost_detections, raw_telemetry=readings, detections=detections
    )
    # Hour 10 averages 0.5 detections per reading and is missing 10:55. Hour 11 averages 3 and is missing 11:00-11:50.
    assert_same_rows(
        result_df,
        [
            (
                1,
                at("2026-10-05 10:50"),
                at("2026-10-05 11:55"),
                12,
                1 * 0.5 + 11 * 3.0,
                1,
            )
        ],
    )


def test_timezone_shift_matches_detection_to_reading_ten_hours_earlier(run):
    detections = [
        make_detection(1, "2026-10-05 12:00"),
        make_detection(2, "2026-10-05 02:00"),
        make_detection(3, "2026-10-09"),
    ]
    readings = [
        make_reading("2026-10-05T12:00:00Z", 20.0),
        make_reading("2026-10-05T02:00:00Z", 10.0),
    ]
    # Detection 1 gets 50 F instead of 68 F, detection 2 loses its 50 F match, and detection 3 is unmatched either way.
    assert_same_rows(
        run(audits.zone_shift_audit, detections=detections, raw_telemetry=readings),
        [(1, 3, 2, 18.0)],
    )


def test_incremental_drift_reports_late_arrivals_outside_lookback_window(run):
    detections = [
        make_detection(day, f"2026-10-{day} 12:00", received="2026-10-30 13:00")
        for day in (20, 21, 30)
    ]
    detections += [
        make_detection(1, "2026-10-28 11:59:59"),
        make_detection(2, "2026-10-28 12:00"),
    ]
    readings = [
        make_reading(f"2026-10-{day}T12:10:00Z", 10.0, received="2026-10-22")
        for day in (20, 21)
    ]
    readings += [
        make_reading(f"2026-10-{day}T12:00:00Z", celsius)
        for day, celsius in ((20, 20.0), (21, 10.0), (30, 20.0))
    ]
    assert_same_rows(
        run(audits.incremental_drift, detections=detections, raw_telemetry=readings),
        [
            (1, 1, at("2026-10-28 06:59:59"), "missing", None, None),
            (20, 1, at("2026-10-20 07:00"), "stale_reading", 50.0, 68.0),
        ],
    )


def test_orphaned_rows_are_limited_to_accepted_exports_and_existing_facts(run):
    existing = [
        make_detection(i, "2026-10-05 12:00", device)
        for device in (1, 2)
        for i in range(20)
    ]
    existing[2] = make_detection(2, "2026-10-05 12:00", confidence=0.1)
    incoming = [make_detection(1, "2026-10-06", confidence=0.29), *existing[3:30]]
    result_df = run(
        audits.orphaned_enriched_rows, detections=existing, detections_export=incoming
    )
    assert_same_rows(
        result_df,
        [
            (0, 1, at("2026-10-05 07:00"), "deleted"),
            (1, 1, at("2026-10-05 07:00"), "filtered"),
        ],
    )


def test_new_species_alert_requires_recent_high_confidence_first_sighting(run):
    sightings = [
        ("on the edge", "2026-10-31 23:00", 0.7),
        ("too early", "2026-10-31 22:59:59", 0.9),
        ("first faint", "2026-11-01 10:00", 0.55),
        ("first faint", "2026-11-01 11:00", 0.99),
        ("first rejected", "2026-10-01", 0.29),
        ("first rejected", "2026-11-01 12:00", 0.8125),
        ("first rejected", "2026-11-01 12:00", 0.699999988),
    ]
    label_ids = {name: i for i, (name, *_) in enumerate(sightings)}
    detections = [
        make_detection(i, ts, label_id=label_ids[name], confidence=score)
        for i, (name, ts, score) in enumerate(sightings)
    ]
    label_rows = [(label_id, name) for name, label_id in label_ids.items()]
    alerts_df = run(
        models.gold_new_species_alerts, detections=detections, species_labels=label_rows
    )
    assert_same_rows(
        alerts_df.select("detection_id", "detected_at", "alert_message"),
        [
            (
                0,
                at("2026-10-31 18:00"),
                "🚨 New visitor! A On The Edge was just detected with 70.0% confidence.",
            ),
            (
                5,
                at("2026-11-01 06:00"),
                "🚨 New visitor! A First Rejected was just detected with 81.3% confidence.",
            ),
        ],
    )


def test_clip_expires_when_last_detection_is_over_ninety_days_old(run):
    clip_refs = [
        ("old.wav", "2026-09-01 23:59:59"),
        ("old.wav", None),
        ("edge.wav", "2026-09-02"),
    ]
    clip_refs += [
        ("edge.wav", "2026-08-20"),
        ("loud.WAV", "2026-08-20"),
        ("timeless.wav", None),
        (None, "2026-08-20"),
    ]
    detections = [
        make_detection(i, ts, clip_name=clip, unlikely=1)
        for i, (clip, ts) in enumerate(clip_refs)
    ]
    assert_same_rows(
        run(retention.clip_expiry, detections=detections),
        [(1, "old.wav", at("2026-09-01 23:59:59"), 2)],
    )


def test_sidecar_and_empty_files_do_not_count_as_backups(run):
    files = [
        ("01.db", 9),
        ("02.db", None),
        ("03.db-wal", 9),
        ("04.db", 0),
        ("06.db", 9),
        ("06.copy", 9),
    ]
    manifest = [
        (path, 1, "detections", f"202610{path[:2]}_030000", size)
        for path, size in files
    ]
    result_df = run(retention.missed_backups, backup_manifest=manifest)
    assert_same_rows(
        result_df, [(1, "detections", date(2026, 10, 3), date(2026, 10, 5), 3)]
    )


def test_lookback_coverage_includes_rows_up_to_the_window_boundary(run):
    timestamps = ("2026-11-02", "2026-10-30", "2026-10-29 23:59:59", "2026-10-20", None)
    result_df = run(
        health.lookback_coverage,
        detections=[make_detection(i, ts) for i, ts in enumerate(timestamps)],
    )
    missed_counts = {1: 3, 2: 2, 4: 1, 7: 1, 14: 0, 28: 0}
    assert_same_rows(
        result_df,
        [
            ("detections", days, count, 4, 1 - count / 4)
            for days, count in missed_counts.items()
        ],
    )


def test_reading_is_delayed_if_over_three_hours_old_on_arrival(run):
    timestamps = ("2026-10-05 09:59:00", "2026-10-05 09:58:59", None)
    readings = [make_reading(ts, received="2026-10-05 12:59") for ts in timestamps]
    result_df = run(
        streams.stream_arrival_delays,
        raw_telemetry=[*readings, make_reading(None, received="2026-10-05 13:00")],
    )
    assert_same_rows(
        result_df,
        [
            (1, at("2026-10-05 12:00"), 3, 1, 10_801),
            (1, at("2026-10-05 13:00"), 1, 0, None),
        ],
    )
