"""Hot key detection and salting for data skew that Spark does not handle automatically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import exprs, quote
from larkhouse.operators.frames import union_by_name
from larkhouse.session import get_shuffle_partitions
from larkhouse.sources.literals import create_local_df

# Row count at which a key is considered hot, and the target size of each of its salt buckets.
CROWDED_ROWS = 100_000

_SAMPLES_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 4096


def find_hot_keys(
    tables: Sequence[DataFrame], key: str, salt_condition: str = "true"
) -> DataFrame | None:
    """Return the hot values of column ``key`` across all ``tables``, estimated by sampling, or None if there are none.

    ``_parts`` is the number of salt buckets a key needs, counting only rows that satisfy ``salt_condition``.
    The result is capped at the ``_MAX_HOT_KEYS`` most frequent keys, so it can always be broadcast. Any key
    beyond the cap has less than ``1 / _MAX_HOT_KEYS`` of the rows, which a single task can handle.
    """
    num_buckets = f"int(least(count_if({salt_condition}) DIV {_SAMPLES_PER_HOT_KEY} + 1, {_MAX_SALT_BUCKETS})) AS _parts"
    # Sample before the union so that the key is only computed for sampled rows.
    sampled = union_by_name(
        df.sample(min(1.0, _SAMPLES_PER_HOT_KEY / CROWDED_ROWS), seed=1)
        for df in tables
    )
    key_counts = sampled.groupBy(key).agg(*exprs("count(*) AS _samples", num_buckets))
    ranked = (
        key_counts.filter(f"_samples >= {_SAMPLES_PER_HOT_KEY}")
        .orderBy(F.desc("_samples"))
        .drop("_samples")
    )
    # Collect once so that every consumer sees the same keys. A lazy plan would resample on each use.
    hot_keys = ranked.take(_MAX_HOT_KEYS)
    return (
        F.broadcast(create_local_df(ranked.sparkSession, hot_keys, ranked.schema))
        if hot_keys
        else None
    )


def salt_hot_keys(rows: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add the salt column ``_part``, 0 for keys not in ``hot_keys``. It hashes the row, so retries are deterministic."""
    salt = f"coalesce(pmod(hash({', '.join(map(quote, rows.columns))}), _parts), 0) AS _part"
    return rows.join(hot_keys, key, "left").selectExpr("* EXCEPT (_parts)", salt)


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join potentially skewed ``rows`` to a lookup table of any size that has one row per ``key``.

    The salt is a hash of the expression ``salt_by``. Each lookup row is replicated only for the salts present for
    its key, so a rare key needs one copy and a hot key one per shuffle partition. ``rows`` is read twice.
    """
    salt = F.expr(
        f"pmod(xxhash64({salt_by}), {get_shuffle_partitions(rows.sparkSession)})"
    )
    salted = rows.withColumn("_salt", salt)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")
