"""Test the time-based joins against brute-force reference implementations."""

from datetime import timedelta
from random import Random

import pytest

from larkhouse.operators import skew
from larkhouse.operators.nearest import nearest_join
from larkhouse.operators.time_joins import around, band_join, interval_join
from larkhouse.sources.literals import create_local_df
from tests.support import assert_same_rows, at, collect_sorted_rows

SECOND = timedelta(seconds=1)
TOLERANCE = 3 * SECOND
EVENTS = "id int, device int, heard timestamp_ntz"
READINGS = "device int, taken timestamp_ntz, a double, b string"


def generate_time_series(seed, num_readings):
    """Generate whole-second events and quarter-second readings spanning several time buckets around the Unix epoch."""
    rng, start = Random(seed), at("1970-01-01")

    def random_ts(step):
        steps = 150 * SECOND // step
        return (
            None if rng.random() < 0.03 else start + step * rng.randint(-steps, steps)
        )

    events = [
        (event_id, rng.choice((1, 1, 2, None)), random_ts(SECOND))
        for event_id in range(1500)
    ]
    readings = [
        (
            rng.choice((1, 1, 2, None)),
            random_ts(SECOND / 4),
            rng.choice((None, 1.0, 2.0)),
            rng.choice((None, "x")),
        )
        for _ in range(num_readings)
    ]
    return events, readings


def get_readings_within_tolerance(event, readings):
    _, device, event_ts = event
    device_readings = (
        row
        for row in readings
        if None not in (device, event_ts, row[1]) and row[0] == device
    )
    return [row[1:] for row in device_readings if abs(row[1] - event_ts) <= TOLERANCE]


def brute_force_nearest_join(events, readings):
    for event in events:

        def sort_key(row, event_ts=event[2]):
            return abs(row[0] - event_ts) // SECOND, *(
                (value is None, value or 0) for value in row
            )

        yield *event, *min(
            get_readings_within_tolerance(event, readings),
            key=sort_key,
            default=(None,) * 3,
        )


def run_join(spark, join_fn, events, readings):
    input_dfs = create_local_df(spark, events, EVENTS), create_local_df(
        spark, readings, READINGS
    )
    return join_fn(*input_dfs, "heard", "taken", TOLERANCE, ["device"])


@pytest.mark.parametrize("count", [0, 60, 150, 400, 3000])
def test_nearest_join_matches_brute_force(spark, count):
    events, readings = generate_time_series(count, count)
    assert_same_rows(
        run_join(spark, nearest_join, events, readings),
        brute_force_nearest_join(events, readings),
    )


def test_skewed_buckets_are_split_without_changing_the_result(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 400)
    events, readings = generate_time_series(1, 300)
    hot_ts = at("1970-01-01 00:01:35")
    events += [
        (event_id, 1, hot_ts if event_id % 3 else None)
        for event_id in range(2000, 5000)
    ]
    readings += [(1, hot_ts + SECOND / 2, float(i % 7), None) for i in range(1000)]

    result_df = run_join(spark, nearest_join, events, readings)
    assert_same_rows(result_df, brute_force_nearest_join(events, readings))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        tasks_df = result_df.selectExpr("*", "spark_partition_id() AS task").filter(
            "id >= 2000"
        )
        max_rows = max(
            count
            for *_, count in collect_sorted_rows(
                tasks_df.groupBy("heard", "taken", "task").count()
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max_rows < 1500


@pytest.mark.parametrize(
    ("offsets", "chosen"),
    [
        ([-900], -900),
        ([900], 900),
        ([-900.5, 900.5], None),
        ([-900.5, -900], -900),
        ([-900, 900], -900),
        ([-900, 899.5], 899.5),
        ([-120, 60], 60),
        ([-1.9, -1, 1.1], -1.9),
        ([-0.5, 0], -0.5),
    ],
)
def test_nearest_join_tolerance_and_tie_breaking_without_join_keys(
    spark, offsets, chosen
):
    ts = at("2026-10-05 08:00")
    event_df = create_local_df(spark, [(ts,)], "heard timestamp_ntz")
    readings_df = create_local_df(
        spark,
        [(ts + SECOND * x, float(x)) for x in offsets],
        "taken timestamp_ntz, x double",
    )
    assert (
        nearest_join(event_df, readings_df, "heard", "taken", 900 * SECOND).first().x
        == chosen
    )


@pytest.mark.parametrize(
    ("stuck", "copies"), [(0, 0), (0, 1000), (1000, 0), (1000, 1000)]
)
def test_band_join_returns_each_pair_once_with_and_without_skew(
    spark, as_if_large, monkeypatch, stuck, copies
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 400)
    events, readings = generate_time_series(2, 300)
    events += [(2000 + i, 1, at("1970-01-01 00:01")) for i in range(stuck)]
    readings += [(1, at("1970-01-01"), 1.0, "x")] * copies + [
        (1, at("1970-01-01 00:00:58"), 2.0, None)
    ]
    pairs = [
        (*event, *row)
        for event in events
        for row in get_readings_within_tolerance(event, readings) or [(None,) * 3]
    ]
    assert_same_rows(run_join(spark, band_join, events, readings), pairs)


def test_around_keeps_all_matches_and_drops_events_beyond_twice_the_tolerance(spark):
    events, readings = generate_time_series(3, 20)
    candidates = set(collect_sorted_rows(run_join(spark, around, events, readings)))
    assert {
        event for event in events if get_readings_within_tolerance(event, readings)
    } <= candidates
    for _, device, event_ts in candidates:
        assert any(
            row[0] == device and row[1] and abs(row[1] - event_ts) <= 2 * TOLERANCE
            for row in readings
        )


def test_interval_join_excludes_both_bounds(spark):
    events = generate_time_series(4, 0)[0]
    start = at("1970-01-01")
    intervals = [
        (1, start - 100 * SECOND, start + 7 * SECOND),
        (1, start, start + 2 * SECOND),
        (2, start, start),
    ]
    intervals_df = create_local_df(
        spark, intervals, "device int, opens timestamp_ntz, closes timestamp_ntz"
    )
    events_df = create_local_df(spark, events, EVENTS)
    result_df = interval_join(
        events_df, intervals_df, "heard", "opens", "closes", TOLERANCE, ["device"]
    )
    valid_events = [event for event in events if event[2]]
    assert_same_rows(
        result_df,
        [
            (*e, *i[1:])
            for e in valid_events
            for i in intervals
            if e[1] == i[0] and i[1] < e[2] < i[2]
        ],
    )
