"""File and folder operations on any file system Spark can access, using the Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from larkhouse.errors import ConfigurationError

# Object stores where a file becomes visible only once fully written, and a rename is implemented as a copy.
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI, so it resolves the same way on every executor."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a folder (non-recursive)."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return sum(entry.getLen() for entry in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Return up to ``length`` bytes from the start of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(length))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getUri().getScheme() in _OBJECT_STORE_SCHEMES:
        _write_text(fs, hadoop_path, text)
        return
    fs = _get_raw_filesystem(fs)
    staging_path = hadoop_path.suffix(".draft")
    _write_text(fs, staging_path, text)
    if not fs.rename(staging_path, hadoop_path):
        _rename_with_overwrite(spark, fs, staging_path, hadoop_path)


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Mark a path as safe to overwrite and return it. Raise if it already exists and was not previously claimed.

    An empty marker file next to the path records ownership, so a mistyped output folder cannot cause data loss.
    """
    parent, _, name = path.rpartition("/")
    fs, marker_path = _get_fs_and_path(spark, f"{parent}/_{name}.owned")
    if not fs.exists(marker_path):
        if exists(spark, path):
            raise ConfigurationError(
                f"{path} was not written by this library, so it will not be replaced"
            )
        _get_raw_filesystem(fs).createNewFile(marker_path)
    return path


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary folder and delete it when the context exits.

    The library deletes only these folders and those from ``create_session_folder``, never pre-existing data.
    """
    path, fs, hadoop_path = _create_unique_folder(spark, prefix)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def create_session_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named temporary folder that is deleted when the application exits."""
    path, fs, hadoop_path = _create_unique_folder(spark, prefix)
    fs.deleteOnExit(hadoop_path)
    return path


def _create_unique_folder(spark: SparkSession, prefix: str) -> tuple[str, Any, Any]:
    path = f"{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def _get_raw_filesystem(system: Any) -> Any:
    """Bypass Hadoop's local checksum files, which cannot be replaced atomically together with their data file."""
    return (
        system.getRawFileSystem() if system.getUri().getScheme() == "file" else system
    )


def _write_text(system: Any, hadoop_path: Any, text: str) -> None:
    with closing(system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def _rename_with_overwrite(
    spark: SparkSession, system: Any, source: Any, target: Any
) -> None:
    """Rename a file with the ``OVERWRITE`` option, which HDFS requires to replace an existing target."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    hadoop.FileContext.getFileContext(system.getUri(), system.getConf()).rename(
        source, target, options
    )
