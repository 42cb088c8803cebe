"""Tests for the SQL expression builders against hand-computed expected values."""

import zlib
from datetime import date, datetime, timedelta, timezone
from random import Random

import pytest

from larkhouse.functions import measurements, sql, text, times
from larkhouse.sources.literals import create_local_df
from tests.support import at, collect_sorted_rows

CHICAGO = "America/Chicago"


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over column ``x`` against a mapping of inputs to expected values."""

    def assert_expression(expression, data_type, cases):
        input_df = create_local_df(
            spark, enumerate(cases), f"case_no int, x {data_type}"
        )
        results = [
            result
            for _, result in collect_sorted_rows(
                input_df.selectExpr("case_no", expression)
            )
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression


def test_iso_to_utc_applies_offset_and_returns_null_for_invalid_input(check):
    valid = {
        "2026-10-05T07:05:03.120455+00:00": at("2026-10-05 07:05:03.120455"),
        "2026-10-05T07:05:03Z": at("2026-10-05 07:05:03"),
        "2026-10-05T23:05:03-05:00": at("2026-10-06 04:05:03"),
        "2026-10-05T07:05:03.5+05:30": at("2026-10-05 01:35:03.5"),
        "  2026-10-05 07:05:03 ": at("2026-10-05 07:05:03"),
        "2026-10-05T07:05:03.123456789": at("2026-10-05 07:05:03.123456"),
    }
    # Synthetic malformed timestamps.
    invalid = [
        None,
        "",
        "clock not set",
        "2026",
        "2026-10-05",
        "07:05:03",
        "2026-10-05T07:05",
        "2026-02-30T00:00:00",
    ]
    invalid += [
        "0000-01-01T00:00:00+00:00",
        "2026-10-05T24:00:00",
        "2026-10-05T07:05:03 EST",
        "now",
        "2026-1-5 7:5:3",
    ]
    invalid += [
        "2026-10-05T07:05:03-05:00 +00:00",
        "2026-1-5T07:05:03.1+00:00",
        "2026-10-05T07:05:3Z+00:00",
    ]
    check(
        times.to_timestamp_ntz(times.iso_to_utc("x")),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_out_of_range_epoch_seconds_return_null(check):
    cases = {
        0: at("1970-01-01"),
        -1: at("1969-12-31 23:59:59"),
        253402300799: at("9999-12-31 23:59:59"),
    }
    cases |= dict.fromkeys([None, 253402300800, -62135596801, 2**63 - 1])
    check(times.to_timestamp_ntz(times.epoch_to_utc("x")), "bigint", cases)


def test_two_instants_map_to_same_local_time_when_dst_ends(check):
    cases = dict.fromkeys(
        [at("2026-11-01 06:30"), at("2026-11-01 07:30")], at("2026-11-01 01:30")
    )
    check(times.utc_to_local("x", CHICAGO), "timestamp_ntz", cases)


def test_ambiguous_or_nonexistent_local_time_uses_offset_before_dst_transition(check):
    cases = {
        at("2026-11-01 01:30"): at("2026-11-01 06:30"),
        at("2026-03-08 02:30"): at("2026-03-08 08:30"),
    }
    check(
        times.to_timestamp_ntz(times.local_to_utc("x", CHICAGO)), "timestamp_ntz", cases
    )


def test_hour_start_floors_timestamps_before_and_after_epoch(check):
    cases = {
        at("2026-10-05 07:59:59.999999"): at("2026-10-05 07:00"),
        at("1969-12-31 23:59:59.5"): at("1969-12-31 23"),
    }
    check(times.hour_start("x"), "timestamp_ntz", cases)


def test_seconds_between_truncates_and_days_between_counts_calendar_days(check):
    start = sql.literal(at("2026-10-05 23:59"))
    seconds_cases = {at("2026-10-05 23:59:01.9"): 1, at("2026-10-05 23:58:58.1"): -1}
    check(times.seconds_between(start, "x"), "timestamp_ntz", seconds_cases)
    check(
        times.days_between(start, "x"),
        "timestamp_ntz",
        {at("2026-10-05 23:59:59"): 0, at("2026-10-06 00:01"): 1},
    )


def test_time_bucket_width_must_be_whole_seconds():
    with pytest.raises(ValueError, match="whole"):
        times.time_bucket_index("x", timedelta(milliseconds=1500))


def test_name_normalization_trimming_and_title_case(check):
    check(
        text.normalize_name("x"),
        "string",
        {" ÉUS Fus ": "éus fus", "A_b\t": "a_b\t", None: None},
    )
    check(text.strip_whitespace("x"), "string", {" \t a  b \n": "a  b", " ": ""})
    titles = {
        "aus_BUS": "Aus Bus",
        " o'lus  mus-nus": " O'lus  Mus-nus",
        "éus\tfus": "Éus\tfus",
        "": "",
        None: None,
    }
    check(text.title_case("x"), "string", titles)


def test_display_formats(check):
    evening = at("2026-10-05 19:03:09")
    midnight = at("2026-11-01")
    tile_cases = {evening: "Oct 5, 7:03 PM", midnight: "Nov 1, 12:00 AM"}
    log_cases = {evening: "2026-10-05 07:03:09 PM", midnight: "2026-11-01 12:00:00 AM"}
    check(text.format_time("x", text.TILE_TIME_FORMAT), "timestamp_ntz", tile_cases)
    check(text.format_time("x", text.LOG_TIME_FORMAT), "timestamp_ntz", log_cases)
    check(text.hour_label("x"), "int", {0: "00", 23: "23"})
    check(text.format_count("x"), "bigint", {0: "0", 1234567: "1,234,567"})


def test_alert_message_rounds_confidence_half_up(check):
    template = "🚨 New visitor! A 100% Lark was just detected with {}% confidence."
    cases = {
        0.7: template.format("70.0"),
        0.8125: template.format("81.3"),
        1.2: template.format("120.0"),
        None: None,
    }
    check(text.alert_message("'100% Lark'", "x"), "double", cases)


def test_confidence_tiers_include_lower_bound(check):
    cases = {
        0.3: "Low",
        0.499999: "Low",
        0.5: "Medium",
        0.699999988: "Medium",
        0.7: "High",
        1.2: "High",
    }
    check(measurements.confidence_tier("x", 0.7, 0.5), "double", cases)
    check(
        measurements.tier_order("x"),
        "string",
        {"High": 1, "Medium": 2, "Low": 3, None: 3},
    )


def test_unit_conversion_and_binning(check):
    check(
        measurements.celsius_to_fahrenheit("x"),
        "double",
        {21.37: 21.37 * 9 / 5 + 32, -40.0: -40.0, None: None},
    )
    check(
        measurements.bin_start("x", 5),
        "double",
        {-1.0: -5, -5.0: -5, 4.999: 0, 100.0: 100, 1e300: None},
    )
    check(
        measurements.bin_start("x", 5),
        "double",
        {9.2e18: 92 * 10**17, -9.2e18: -92 * 10**17, -(2.0**63): None},
    )


def test_sql_literals_round_trip(spark):
    values = [
        "it's \\' ${spark.app.name} -- \n\\u0041 %",
        0.1,
        -1e-300,
        2**40,
        True,
        date(2026, 1, 2),
        datetime.max,
    ]
    assert collect_sorted_rows(
        spark.range(1).selectExpr(*map(sql.literal, values))
    ) == [tuple(values)]
    assert sql.literal(
        datetime(2026, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == sql.literal(at("2025-12-31 22:00"))


def test_is_in_with_empty_list_matches_nothing(check):
    check(sql.is_in("x", []), "int", {1: False, None: None})
