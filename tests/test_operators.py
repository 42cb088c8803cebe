"""Tests for lookups, ranking, filters, deduplication, graphs and the metrics layer."""

from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from larkhouse.operators import dedupe, filters, lookups, ranking
from larkhouse.operators.graph import connected_components
from larkhouse.plans.metrics import DETECTION_METRICS
from larkhouse.schemas import ENRICHED_DETECTIONS
from larkhouse.sources.literals import create_local_df
from tests.support import assert_same_rows, at, collect_sorted_rows


def test_smallest_match_returns_minimum_of_all_matches(spark):
    rng = Random(3)

    def make_lookup_df():
        pairs = [
            (rng.choice((None, *range(60))), rng.choice((None, *"adfx")))
            for _ in range(80)
        ]
        return create_local_df(spark, pairs, "k int, v string")

    df = create_local_df(spark, [(key,) for key in (None, *range(70))], "key int")
    lookup_dfs = [make_lookup_df(), make_lookup_df(), make_lookup_df()]
    matches_df = lookups.every_match(df, "key", lookup_dfs, "'e'", "name")
    assert matches_df.count() > df.count()
    assert_same_rows(
        lookups.smallest_match(df, "key", lookup_dfs, "'e'", "name"),
        matches_df.groupBy("key").agg(F.min("name")),
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch, capsys):
    lookup_df = spark.range(2_000_000)
    spark.range(10**9).join(lookups.broadcast_if_small(lookup_df), "id").explain()
    assert "Broadcast" not in capsys.readouterr().out

    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 8 * 2_000_000)
    spark.range(10**9).join(lookups.broadcast_if_small(lookup_df), "id").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_deduplication_never_mixes_row_versions(spark):
    old, new = at("2026-01-01"), at("2026-01-02")
    versions = [
        (1, 0, "z", old),
        (1, None, "a", new),
        (1, 5, None, new),
        (1, 5, "é", new),
        (1, 5, "z", new),
    ]
    df = create_local_df(
        spark,
        [*versions, *[(None, 1, "n", old)] * 2],
        "key int, a int, b string, seen timestamp_ntz",
    )
    assert collect_sorted_rows(dedupe.dedupe_by_key(df, ["key"], "seen")) == [
        (1, 5, "z", new),
        (None, 1, "n", old),
    ]
    assert collect_sorted_rows(dedupe.dedupe_and_count(df, ["key"], "seen")) == [
        (1, 5, "z", new, 5),
        (None, 1, "n", old, 2),
    ]
    assert collect_sorted_rows(dedupe.dedupe_by_key(df.select("key"), ["key"])) == [
        (1,),
        (None,),
    ]


@pytest.mark.parametrize("by", [[], ["team"]])
def test_number_rows_matches_row_number_across_partitions(spark, by):
    df = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, NULL, least(id % 40, 9)) AS team", "hash(id) AS score", "id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df = ranking.number_rows(df, [F.desc("score"), "id"], "place", by)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(numbered_df.inputFiles()) > 1
    window = f"{'PARTITION BY team' if by else ''} ORDER BY score DESC, id"
    assert_same_rows(numbered_df, df.selectExpr(f"row_number() OVER ({window})", "*"))


def test_first_occurrences_keep_ties_and_drop_null_keys(spark):
    early, late = at("2026-01-01"), at("2026-01-02")
    sightings = [
        ("a", early, 1),
        ("a", early, 2),
        ("a", late, 3),
        ("a", None, 4),
        (None, early, 5),
    ]
    df = create_local_df(spark, sightings, "name string, seen timestamp_ntz, id int")
    assert (
        collect_sorted_rows(ranking.first_occurrences(df, ["name"], "seen"))
        == sightings[:2]
    )


def test_null_key_counts_toward_top_k_but_returns_no_rows(spark):
    df = create_local_df(
        spark,
        [(name,) for name in (None, None, None, "b", "b", "a", "a", "c")],
        "name string",
    )
    assert collect_sorted_rows(ranking.filter_top_k_groups(df, "name", 2)) == [
        ("a",),
        ("a",),
    ]


def test_date_range_bounds_are_inclusive_and_optional(spark):
    timestamps = [
        at("2026-01-01 23:59:59.999999"),
        at("2026-01-02"),
        at("2026-01-03 23:59:59.999999"),
        at("2026-01-04"),
    ]
    df = create_local_df(spark, [(ts,) for ts in timestamps], "seen timestamp_ntz")
    assert (
        collect_sorted_rows(
            filters.date_range_filter(df, "seen", date(2026, 1, 2), date(2026, 1, 3))
        )
        == collect_sorted_rows(df)[1:3]
    )
    assert (
        collect_sorted_rows(
            filters.date_range_filter(df, "seen", None, date(2026, 1, 1))
        )
        == collect_sorted_rows(df)[:1]
    )
    assert (
        collect_sorted_rows(
            filters.date_range_filter(df, "seen", date(2026, 1, 4), None)
        )
        == collect_sorted_rows(df)[3:]
    )


def test_lookback_is_relative_to_latest_target_timestamp(spark):
    timestamps = [
        at("1899-12-31"),
        at("2026-01-07 23:59:59"),
        at("2026-01-08"),
        at("2026-01-10"),
    ]
    df = create_local_df(spark, [(ts,) for ts in timestamps], "seen timestamp_ntz")
    for target_df, start_index in ((df, 2), (df.limit(0), 1)):
        cutoffs = filters.get_lookback_cutoffs(target_df, "seen", timedelta(days=2))
        assert (
            collect_sorted_rows(filters.lookback_filter(df, cutoffs, "seen"))
            == collect_sorted_rows(df)[start_index:]
        )


def test_search_treats_special_characters_literally(spark):
    rows = [("Say's 100% É", None), ("say's 1000 é", "x"), ("say's 10", "0% é")]
    df = create_local_df(spark, rows, "a string, b string")
    assert collect_sorted_rows(filters.search_text(df, "SAY'S 100% é", ["a", "b"])) == [
        ("Say's 100% É", None)
    ]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = Random(2).sample(range(100, 180), 80)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(200, 600)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a int, b int"), "a", "b"
    )
    expected = [
        *((node, 100) for node in range(101, 180)),
        *((node, 200) for node in (*range(201, 600), 999)),
        (9, 8),
    ]
    assert_same_rows(components_df, expected)


def test_measures_are_aggregated_per_group(spark):
    noon = at("2026-01-01 12:00")
    detections = [
        ("Lark", 0.9, "High", 50.0),
        ("Lark", 0.7, "High", None),
        (None, 0.35, "Low", 70.0),
    ]
    rows = [
        (1, 1, noon, name, "x", score, tier, temperature, None, None)
        for name, score, tier, temperature in detections
    ]
    enriched_df = create_local_df(spark, rows, ENRICHED_DETECTIONS)

    assert_same_rows(DETECTION_METRICS.query(enriched_df), [(3, 1, 2 / 3, 0.65, 60.0)])
    assert_same_rows(
        DETECTION_METRICS.query(enriched_df, where="detection_hour = 0"),
        [(0, 0, None, None, None)],
    )
    assert collect_sorted_rows(
        DETECTION_METRICS.query(enriched_df, ["species"], ["distinct_species"])
    ) == [("Lark", 1), (None, 0)]
    with pytest.raises(ValueError, match="wingspan"):
        DETECTION_METRICS.query(enriched_df, ["wingspan"])
