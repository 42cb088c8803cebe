"""Partitioning of large tables by time period and device bucket, which limits the data that an update rewrites.

A partition name is the period's start date, followed by the bucket number if there is one: ``2026-10-05_3``.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from larkhouse.functions.measurements import clamp
from larkhouse.functions.sql import quote
from larkhouse.schemas import DEVICE_KEY_COLUMNS
from larkhouse.sources import files

PARTITION = "part"
GRAINS = ("day", "week", "month")

# IDs, timestamps and paths vary little between rows, so they compress well with Parquet v2 delta encodings.
_PARQUET_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Out-of-range timestamps are clamped to these periods to bound the partition count. Null timestamps go in the last.
_FIRST_PERIOD = date(2000, 1, 1)
_LAST_PERIOD = date(2100, 1, 1)


@dataclass(frozen=True)
class Partitioning:
    """Partitions rows by the ``time`` expression truncated to ``grain``, and hashes columns ``by`` into ``buckets``."""

    time: str
    grain: str = "week"
    by: tuple[str, ...] = ()
    buckets: int = 1

    def __post_init__(self) -> None:
        if self.grain not in GRAINS or self.buckets < 1:
            raise ValueError(
                f"a period is one of {', '.join(GRAINS)} and has a bucket at least, unlike {self}"
            )

    @property
    def name(self) -> str:
        """The SQL expression for a row's partition name."""
        period = self.period_of(self.time)
        return f"concat({period}, '_', {self._bucket})" if self.by else period

    def period_of(self, time_expr: str) -> str:
        """Return a SQL expression for a timestamp's period start date as a string. It is monotonic in the timestamp."""
        date_expr = f"try_cast({time_expr} AS date)"
        period_start = (
            date_expr if self.grain == "day" else f"trunc({date_expr}, '{self.grain}')"
        )
        return f"string({clamp(period_start, _FIRST_PERIOD, _LAST_PERIOD)})"

    def between(
        self, partitions: Iterable[str], start: date | None, end: date | None
    ) -> list[str]:
        """Prune partitions to the inclusive date range ``start`` to ``end``. None leaves that side unbounded."""
        first = self._first_day(start or date.min)
        last = self._first_day(end or date.max)
        return [
            name for name in partitions if first <= get_partition_period(name) <= last
        ]

    def in_buckets_of(self, partitions: Iterable[str], rows: DataFrame) -> list[str]:
        """Prune partitions to the buckets that the ``by`` columns of ``rows`` hash to."""
        buckets = collect_partition_values(rows, self._bucket) if self.by else [""]
        return [name for name in partitions if name.partition("_")[2] in buckets]

    @property
    def _bucket(self) -> str:
        return f"string(pmod(hash({', '.join(map(quote, self.by))}), {self.buckets}))"

    def _first_day(self, day: date) -> str:
        offset_days = {"day": 0, "week": day.weekday(), "month": day.day - 1}[
            self.grain
        ]
        return str(max(_FIRST_PERIOD, min(day - timedelta(offset_days), _LAST_PERIOD)))


@dataclass(frozen=True)
class Layout:
    """The time grain and bucket count for a job's large tables. Aim for partitions of at most a few gigabytes."""

    grain: str = "week"
    buckets: int = 4

    def by_time(self, time_expr: str) -> Partitioning:
        """Partition by time only, for tables that are always fully overwritten or have no device key."""
        return Partitioning(time_expr, self.grain)

    def by_device(self, time_expr: str) -> Partitioning:
        """Partition by time and device bucket, for tables that are updated per device."""
        return Partitioning(time_expr, self.grain, DEVICE_KEY_COLUMNS, self.buckets)


DEFAULT_LAYOUT = Layout()


def get_partition_period(partition: str) -> str:
    """Return the period of a partition name. In a partition filter, a period matches all of its buckets."""
    return partition.partition("_")[0]


def chosen(names: Iterable[str], partition_filter: Iterable[str] | None) -> list[str]:
    """Return the sorted partitions that match the filter by name or period, or all of them if it is None."""
    allowed = None if partition_filter is None else set(partition_filter)
    return sorted(
        name
        for name in names
        if allowed is None or name in allowed or get_partition_period(name) in allowed
    )


def collect_partition_values(rows: DataFrame, partition_expr: str) -> list[str]:
    """Collect the distinct values of a partition, period or bucket expression. The layout bounds their cardinality."""
    return sorted(
        value for (value,) in rows.selectExpr(partition_expr).distinct().collect()
    )


def list_partition_values(spark: SparkSession, folder: str) -> list[str]:
    """List the partition values of the subfolders written by ``folder_writer``."""
    parsed_names = (name.partition("=") for name in files.list_names(spark, folder))
    return [value for column, _, value in parsed_names if column == PARTITION]


def cluster_by_partition(rows: DataFrame, partition_expr: str) -> DataFrame:
    """Rebalance rows by a partition expression, splitting large partitions across tasks."""
    return (
        rows.selectExpr("*", f"{partition_expr} AS _partition")
        .hint("rebalance", "_partition")
        .drop("_partition")
    )


def folder_writer(
    rows: DataFrame, subfolder: str, regroup: bool = True
) -> DataFrameWriter:
    """Return a writer that partitions its output by the ``subfolder`` expression.

    ``regroup`` rebalances the rows first to produce well-sized files, splitting large partitions across tasks.
    """
    output_df = rows.selectExpr("*", f"{subfolder} AS {PARTITION}")
    return (
        (output_df.hint("rebalance", PARTITION) if regroup else output_df)
        .write.options(**_PARQUET_COMPRESSION_OPTIONS)
        .partitionBy(PARTITION)
    )
