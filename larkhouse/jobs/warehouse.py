"""Storage layout of the bronze, silver and gold tables."""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larkhouse import schemas
from larkhouse.functions.times import epoch_to_utc
from larkhouse.operators.filters import date_range_filter, lookback_filter
from larkhouse.plans.models import Models
from larkhouse.rules import DEFAULT_RULES, Rules
from larkhouse.session import map_concurrently, require_utc
from larkhouse.sources.extents import compute_partition_stats
from larkhouse.sources.partitions import (
    DEFAULT_LAYOUT,
    PARTITION,
    Layout,
    Partitioning,
    collect_partition_values,
)
from larkhouse.sources.tables import Table, read_table, save_table

# Merge key for each event table.
MERGE_KEYS = {"detections": schemas.DETECTION_KEY, "raw_telemetry": schemas.READING_KEY}


@dataclass(frozen=True)
class StoredModels(Models):
    """Models backed by a warehouse's bronze ``tables``, with support for partition pruning."""

    tables: Mapping[str, Table] = field(kw_only=True)

    def is_scattered(self, name: str) -> bool:
        """Return False, since stored rows are already clustered by time period."""
        return False

    def opened_for(self, cutoffs: DataFrame) -> Models:
        """Read only the partitions in some device's lookback window. A new or inactive device adds only its own."""

        def read_lookback_partitions(name: str) -> DataFrame:
            partition_stats = compute_partition_stats(
                self.tables[name], MERGE_KEYS[name]
            )
            required_partitions = lookback_filter(
                partition_stats,
                cutoffs,
                "latest",
                schemas.DEVICE_KEY_COLUMNS,
                self.slack[name],
            )
            return self.tables[name].read(
                collect_partition_values(required_partitions, PARTITION)
            )

        return Models(
            ChainMap(
                map_concurrently(
                    cutoffs.sparkSession, MERGE_KEYS, read_lookback_partitions
                ),
                self.bronze,
            ),
            self.rules,
        )


class Warehouse:
    """The tables under one root folder. Large tables are partitioned by event time according to ``layout``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> None:
        require_utc(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.rules = rules
        self.layout = layout
        table = self._table
        by_time = layout.by_time
        by_device = layout.by_device

        # The raw date prefix is accurate enough for partitioning, and far cheaper than parsing the timestamp.
        raw_date_expr = "left(ltrim(recorded_at), 10)"
        self.bronze = {
            "detections": table(
                "bronze/detections",
                schemas.DETECTIONS,
                by_device(epoch_to_utc("detected_at")),
            ),
            "raw_telemetry": table(
                "bronze/raw_telemetry", schemas.RAW_TELEMETRY, by_device(raw_date_expr)
            ),
            "species_labels": table("bronze/species_labels", schemas.LABELS),
            "taxonomy": table("bronze/taxonomy", schemas.NAME_LIST),
            "species_common_names": table(
                "bronze/species_common_names", schemas.NAME_LIST
            ),
        }
        self.silver_detections = table(
            "silver/detections", schemas.SILVER_DETECTIONS, by_time("detected_at_utc")
        )
        self.silver_telemetry = table(
            "silver/telemetry", schemas.SILVER_TELEMETRY, by_time("recorded_at_utc")
        )
        self.facts = table(
            "gold/detection_facts", schemas.DETECTION_FACTS, by_time("detected_at")
        )
        self.enriched = table(
            "gold/enriched_detections",
            schemas.ENRICHED_DETECTIONS,
            by_device("detected_at"),
        )
        self.alerts = table("gold/new_species_alerts", schemas.NEW_SPECIES_ALERTS)

    @property
    def tables(self) -> dict[str, Table]:
        """Every table, under a name like ``gold_detection_facts``."""
        derived = (
            self.silver_detections,
            self.silver_telemetry,
            self.facts,
            self.enriched,
            self.alerts,
        )
        return {
            "_".join(table.path.split("/")[-2:]): table
            for table in (*self.bronze.values(), *derived)
        }

    def models(self) -> Models:
        """Return lazy models over the current snapshot of the bronze tables."""
        bronze_dfs = {
            name: table.required().read() for name, table in self.bronze.items()
        }
        return StoredModels(bronze_dfs, self.rules, tables=self.bronze)

    @staticmethod
    def between(table: Table, start: date | None, end: date | None) -> DataFrame:
        """Read the facts or enriched table for a local date range, scanning only the matching partitions."""
        partitions = (
            table.partitioning.between(table.partitions(), start, end)
            if start or end
            else None
        )
        return date_range_filter(
            table.required().read(partitions), "detected_at", start, end
        )

    def record(self, name: str, report: DataFrame) -> DataFrame:
        """Save a job report, overwriting the previous one, and return the saved table."""
        return save_table(report, f"{self.folder}/reports/{name}")

    def report(self, name: str) -> DataFrame:
        """Read the latest saved report with the given name."""
        return read_table(self.spark, f"{self.folder}/reports/{name}")

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view for ``spark.sql``."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def _table(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, partitioning)
