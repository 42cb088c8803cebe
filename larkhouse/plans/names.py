"""Resolve classifier labels to common names from the taxonomy, falling back to the curated list, then the label."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs
from larkhouse.functions.text import title_case
from larkhouse.operators.frames import union_by_name
from larkhouse.operators.graph import connected_components
from larkhouse.operators.lookups import (
    broadcast_if_small,
    every_match,
    is_small,
    smallest_match,
)
from larkhouse.sources.scratch import materialize
from larkhouse.sources.taxonomy_json import (
    flatten_responses,
    normalize_name_pairs,
    parse_valid_responses,
)


def stage_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Lowercase the taxonomy's join key, without trimming or deduplicating it."""
    return taxonomy.selectExpr(
        "lower(scientific_name) AS scientific_name", "common_name"
    )


@dataclass(frozen=True)
class SpeciesNameLookups:
    """The lookup tables used to resolve a detection's species names.

    Attributes:
        labels: The classifier's labels, or None if the input already has a ``scientific_name`` column.
    """

    labels: DataFrame | None
    taxonomy: DataFrame
    name_list: DataFrame

    def are_small(self) -> bool:
        """Return whether all lookups can be broadcast, so that adding names needs no shuffle."""
        return all(
            is_small(df)
            for df in (self.labels, self.taxonomy, self.name_list)
            if df is not None
        )

    def add_every_name(self, df: DataFrame) -> DataFrame:
        """Add ``scientific_name`` and ``common_name``. Duplicate lookup keys fan out to one row per match."""
        return self._resolve(df, every_match)

    def add_one_name(self, df: DataFrame) -> DataFrame:
        """Add ``scientific_name`` and the lexicographically smallest matching ``common_name``."""
        return self._resolve(df, smallest_match)

    def _resolve(self, df: DataFrame, match_fn: Callable[..., DataFrame]) -> DataFrame:
        join_key = "lower(scientific_name) AS _key"
        fallback = title_case("scientific_name")
        if self.labels is None:
            keyed = df.selectExpr("*", join_key)
        else:
            # Compute the join key and fallback once per label instead of once per detection.
            labels = self.labels.selectExpr(
                "id AS label_id",
                "scientific_name",
                join_key,
                f"{fallback} AS _fallback",
            )
            keyed = df.join(broadcast_if_small(labels), "label_id", "left")
            fallback = "_fallback"
        lookups = [
            stage_taxonomy(self.taxonomy),
            self.name_list.selectExpr("scientific_name", "common_name"),
        ]
        return match_fn(keyed, "_key", lookups, fallback, "common_name").drop(
            "_key", "_fallback"
        )


def compute_name_coverage(
    detections: DataFrame, lookups: SpeciesNameLookups
) -> DataFrame:
    """Report the source of each detected label's common name, to find species missing from both lookups."""

    def flag_lookup_keys(lookup: DataFrame, flag_col: str) -> DataFrame:
        keys = lookup.filter("common_name IS NOT NULL").selectExpr(
            "scientific_name AS _key", f"true AS {flag_col}"
        )
        return keys.distinct()

    labels = lookups.labels.selectExpr(
        "id AS label_id",
        "scientific_name",
        "lower(scientific_name) _key",
        "true _known",
    )
    source = """CASE WHEN _known IS NULL THEN 'unknown_label' WHEN scientific_name IS NULL THEN 'unnamed'
                     WHEN _in_taxonomy THEN 'taxonomy' WHEN _in_list THEN 'name_list' ELSE 'fallback' END"""
    return (
        _count_detections_by_label(detections)
        .join(labels, "label_id", "left")
        .join(
            flag_lookup_keys(stage_taxonomy(lookups.taxonomy), "_in_taxonomy"),
            "_key",
            "left",
        )
        .join(flag_lookup_keys(lookups.name_list, "_in_list"), "_key", "left")
        .selectExpr(
            "label_id", "scientific_name", f"{source} AS name_source", "detections"
        )
    )


def find_renamed_labels(
    detections: DataFrame, lookups: SpeciesNameLookups, new_taxonomy: DataFrame
) -> DataFrame:
    """List the detected labels whose display name would change if ``new_taxonomy`` were loaded."""
    current_names = lookups.add_one_name(
        _count_detections_by_label(detections)
    ).withColumnRenamed("common_name", "old_name")
    return (
        SpeciesNameLookups(None, new_taxonomy, lookups.name_list)
        .add_one_name(current_names)
        .filter("common_name != old_name")
        .selectExpr(
            "label_id",
            "scientific_name",
            "old_name",
            "common_name AS new_name",
            "detections",
        )
    )


def find_synonym_groups(
    facts: DataFrame, taxonomy: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Group scientific names that are transitively linked by shared common names in any taxonomy edition."""
    pairs = materialize(
        normalize_name_pairs(taxonomy)
        .union(flatten_responses(parse_valid_responses(payloads)))
        .distinct()
    )
    # An edge from each name to the smallest one sharing its common name gives the same components as all-pairs edges.
    representatives = pairs.groupBy("common_name").agg(
        *exprs("min(scientific_name) AS hub")
    )
    components = connected_components(
        pairs.join(representatives, "common_name"), "scientific_name", "hub"
    )

    detection_counts = facts.groupBy("scientific_name").agg(
        *exprs("count(*) AS detections")
    )
    members = materialize(
        union_by_name(
            [pairs, components.toDF("scientific_name", "root"), detection_counts]
        )
        .groupBy("scientific_name")
        .agg(
            *exprs(
                "count(common_name) AS listings",
                "min(root) AS root",
                "sum(detections) AS detections",
            )
        )
        .filter("listings > 0")
        .selectExpr(
            "scientific_name",
            "coalesce(root, scientific_name) AS group_name",
            "detections",
        )
    )
    group_aggs = exprs(
        "count(*) AS group_size", "coalesce(sum(detections), 0) AS group_detections"
    )
    return members.join(
        members.groupBy("group_name").agg(*group_aggs), "group_name"
    ).selectExpr("scientific_name", "group_name", "group_size", "group_detections")


def _count_detections_by_label(detections: DataFrame) -> DataFrame:
    return detections.groupBy("label_id").agg(*exprs("count(*) AS detections"))
