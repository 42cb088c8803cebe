"""Intermediate results, materialized to the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from larkhouse.errors import ConfigurationError
from larkhouse.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_session_folders: dict[tuple[str, str], str] = {}

# On a mounted filesystem, Hadoop without its native library spawns a process for every file that it creates. Skip the
# _SUCCESS and .crc sidecar files for that reason, and verify the data with Parquet page checksums instead.
_NO_SIDECAR_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_VERIFY_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="larkhouse-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise ConfigurationError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, inside the current ``scratch_scope`` if there is one."""
    return f"{_scope.get() or get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Store everything checkpointed inside the block in a new folder that is deleted on exit."""
    with files.own_folder(spark, f"{get_shared_folder(spark)}/scratch") as folder:
        token = _scope.set(folder)
        try:
            yield folder
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame and read it back, which truncates its lineage and gives the planner accurate size statistics.

    The files are deleted when the current ``scratch_scope`` exits, or with the application if there is no scope.
    The result is read into ``target_session``, which defaults to the DataFrame's own session.
    """
    spark = target_session or df.sparkSession
    path = f"{_scope.get() or _get_session_folder(spark)}/rows-{uuid4().hex}"
    df.write.options(**_NO_SIDECAR_OPTIONS).parquet(path)
    return (
        spark.read.options(**_VERIFY_CHECKSUM_OPTIONS).schema(df.schema).parquet(path)
    )


def _get_session_folder(spark: SparkSession) -> str:
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if cache_key not in _session_folders:
        _session_folders[cache_key] = files.create_session_folder(
            spark, f"{cache_key[1]}/scratch"
        )
    return _session_folders[cache_key]
