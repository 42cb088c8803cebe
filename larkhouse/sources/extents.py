"""Partition statistics stored alongside a table and used for partition pruning."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs, is_in, quote
from larkhouse.functions.times import to_timestamp_ntz
from larkhouse.schemas import MergeKey
from larkhouse.sources.partitions import PARTITION
from larkhouse.sources.tables import Table


def compute_partition_stats(table: Table, key: MergeKey) -> DataFrame:
    """Return the key range (``low`` to ``high``) and latest timestamps per partition (``part``) and sender.

    The timestamps are the maximums of the partitioning time (as ``latest``) and of ``key.newest``, where the table
    has them. The statistics are persisted and refreshed incrementally by reading only the changed partitions.
    """
    agg_exprs = [
        f"min({quote(key.column)}) AS low",
        f"max({quote(key.column)}) AS high",
    ]
    if table.partitioning:
        agg_exprs.append(
            f"{to_timestamp_ntz(f'max(try_cast({table.partitioning.time} AS timestamp))')} AS latest"
        )
    if key.newest:
        agg_exprs.append(f"max({quote(key.newest)}) AS {quote(key.newest)}")

    def compute_stats(partitions: Collection[str]) -> DataFrame:
        grouped = table.read(partitions).groupBy(
            *exprs(f"{table.partition} AS {PARTITION}"), *key.sender
        )
        return grouped.agg(*exprs(*agg_exprs))

    stats_table = Table(
        table.spark, f"{table.path}/extents_by_{key.column}", compute_stats([]).schema
    )
    version, changed_partitions = table.changed_since(stats_table.last_run() or 0)
    if not changed_partitions:
        return stats_table.read()
    unchanged_stats_df = stats_table.read().filter(
        f"NOT {is_in(PARTITION, changed_partitions)}"
    )
    return stats_table.replace(
        unchanged_stats_df.union(compute_stats(changed_partitions)), run=version
    )
