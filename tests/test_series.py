"""Tests for time series gap detection, span merging and coverage across processing block boundaries."""

from datetime import timedelta
from itertools import pairwise
from random import Random

from larkhouse.operators import series
from larkhouse.sources.literals import create_local_df
from tests.support import assert_same_rows, at, collect_sorted_rows

MINUTE = timedelta(minutes=1)

# This date is a Thursday, the first day of a seven-day processing block.
BLOCK_BOUNDARY = at("2026-10-01")


def make_timestamps_df(spark, timestamps):
    return create_local_df(spark, [(ts,) for ts in timestamps], "taken timestamp_ntz")


def test_missing_reading_count_is_gap_intervals_minus_one(spark):
    timestamps = [
        at("2026-11-06 20:15"),
        at("2026-11-07 09:30"),
        at("2026-11-07 09:37:29.999"),
        None,
    ]
    timestamps += [timestamps[2] + 7.5 * MINUTE, timestamps[0]]
    gaps_df = series.find_gaps(
        make_timestamps_df(spark, timestamps), "taken", 5 * MINUTE
    )
    assert collect_sorted_rows(gaps_df) == [
        (timestamps[0], timestamps[1], 158),
        (timestamps[2], timestamps[4], 1),
    ]


def test_gaps_are_found_across_empty_blocks(spark):
    timestamps = [
        BLOCK_BOUNDARY + MINUTE * minutes
        for minutes in (-5_000_000, -10, 0, 10_080, 10_090, 60_000)
    ]
    expected = [
        (start, end, (end - start) // (5 * MINUTE) - 1)
        for start, end in pairwise(timestamps)
    ]
    assert_same_rows(
        series.find_gaps(make_timestamps_df(spark, timestamps), "taken", 5 * MINUTE),
        expected,
    )


def test_merge_spans_matches_sequential_reference_implementation(spark):
    rng, max_gap = Random(5), 30 * MINUTE
    spans = []
    for _ in range(400):
        start = (
            BLOCK_BOUNDARY
            + timedelta(weeks=rng.randrange(6))
            + 10 * MINUTE * rng.randint(-15, 15)
        )
        duration = MINUTE * rng.choice((*(0, 0, 10, 25) * 10, 10_000, 25_000))
        spans.append((rng.randrange(12), start, start + duration, rng.randint(1, 3)))

    expected = []
    for device, start, end, count in sorted(spans):
        if (
            expected
            and expected[-1][0] == device
            and start - expected[-1][2] <= max_gap
        ):
            expected[-1] = (
                device,
                expected[-1][1],
                max(end, expected[-1][2]),
                expected[-1][3] + count,
            )
        else:
            expected.append((device, start, end, count))

    spans_df = create_local_df(
        spark,
        spans,
        "device int, first_at timestamp_ntz, last_at timestamp_ntz, row_count long",
    )
    assert_same_rows(series.merge_spans(spans_df, max_gap, ["device"]), expected)


def test_incomplete_hours_include_empty_hours_and_count_duplicates_once(spark):
    complete_hour = [BLOCK_BOUNDARY - MINUTE * minutes for minutes in (61, 70)]
    incomplete_hour = [BLOCK_BOUNDARY + 60 * MINUTE] * 2
    hours_df = series.find_incomplete_hours(
        make_timestamps_df(spark, complete_hour + incomplete_hour), "taken", expected=2
    )
    assert collect_sorted_rows(hours_df) == [
        (BLOCK_BOUNDARY - 60 * MINUTE, 0, 2),
        (BLOCK_BOUNDARY, 0, 2),
        (incomplete_hour[0], 1, 1),
    ]


def test_explode_range_returns_all_values_of_long_range(spark):
    ranges_df = create_local_df(
        spark, [(-3, 10_000), (5, 4), (None, 1)], "low long, high long"
    )
    exploded_df = series.explode_range(ranges_df, "low", "high", "number").select(
        "number"
    )
    assert collect_sorted_rows(exploded_df) == [
        (number,) for number in range(-3, 10_001)
    ]
