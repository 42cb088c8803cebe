"""Spark session setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from larkhouse.errors import ConfigurationError

UTC_ZONES = ("UTC", "Etc/UTC")

_TIME_ZONE_KEY = "spark.sql.session.timeZone"
_MAX_CONCURRENT_STEPS = 8

# Settings that must be applied before the session starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults tuned for these jobs, applied only if the cluster or the user has not set them.
_DEFAULT_CONFIG = {
    # Let identical stages reuse generated code regardless of their position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task that spans only a few time partitions write them concurrently, without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Let a task keep one sketch per label in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Listing a table's few dozen folders on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Keep batches small: a Python worker holds several at once, and a row can contain a whole file or a long string.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for the library. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("larkhouse").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library defaults to a running session and set it to UTC, so naive timestamp casts are lossless."""
    spark.conf.set(_TIME_ZONE_KEY, "UTC")
    for name, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def require_utc(spark: SparkSession) -> None:
    """Raise if the session time zone is not UTC, since any other zone would silently shift every timestamp."""
    time_zone = spark.conf.get(_TIME_ZONE_KEY)
    if time_zone not in UTC_ZONES:
        raise ConfigurationError(f"{_TIME_ZONE_KEY} must be UTC, not {time_zone}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so one step's straggler tasks don't leave the cluster idle.

    Returns the results in input order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[str], func: Callable[[str], Any]
) -> dict[str, Any]:
    """Apply ``func`` to each name using ``run_concurrently``, and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(func, name) for name in names)),
            strict=True,
        )
    )
