"""Read and write a folder of per-device database files, ``<device_id>.db``, on the executors."""

from collections.abc import Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkhouse.schemas import BIGINT, build_schema
from larkhouse.sources import files
from larkhouse.sources.scratch import materialize


def store_copies(uploads_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` unmodified to its device's database file. Expects one row per device.

    Each file is staged in a sibling folder and renamed into place, so readers see either the old or the new copy
    and task retries are idempotent. A null ``content`` keeps the existing copy. Returns the input rows with
    ``content`` replaced by ``stored_bytes``, the size of the new copy.
    """
    spark = uploads_df.sparkSession
    files.make_folder(spark, files.claim_output_path(spark, folder))
    with files.own_folder(spark, f"{folder}.staged") as staging_folder:
        folder_uri = _to_arrow_uri(spark, folder)
        staging_uri = _to_arrow_uri(spark, staging_folder)

        def write_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, target_root = FileSystem.from_uri(folder_uri)
            _, staging_root = FileSystem.from_uri(staging_uri)

            def write_copy(device_id: pa.Scalar, content: pa.Scalar) -> int | None:
                if not content.is_valid:
                    return None
                staging_path = f"{staging_root}/{uuid4().hex}"
                target_path = f"{target_root}/{device_id.as_py()}.db"
                with fs.open_output_stream(staging_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(staging_path, target_path)
                return fs.get_file_info(target_path).size

            for batch in batches:
                sizes = pa.array(
                    map(write_copy, batch["device_id"], batch["content"]), pa.int64()
                )
                yield batch.drop_columns("content").append_column("stored_bytes", sizes)

        return materialize(
            uploads_df.mapInArrow(
                write_batches,
                build_schema(uploads_df.drop("content").schema, stored_bytes=BIGINT),
            )
        )


def scan_copies(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read a folder of ``<device_id>.db`` files into the uploads schema, so all upload checks and scans apply.

    Spark skips zero-byte files; ``plans.uploads.check_snapshot_age`` reports their devices as missing.
    """
    return (
        spark.read.load(folder, format="binaryFile", pathGlobFilter="*.db")
        .select(
            F.xxhash64("path", "modificationTime").alias("upload_id"),
            F.regexp_extract("path", r"/(-?\d+)\.db$", 1)
            .try_cast("bigint")
            .alias("device_id"),
            F.lit(dataset).alias("dataset"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            "content",
        )
        .filter("device_id IS NOT NULL")
    )


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a URI for executor writes through Arrow, which uses ``s3://`` instead of Hadoop's ``s3a://``."""
    return files.qualify_path(spark, path).replace("s3a://", "s3://", 1)
