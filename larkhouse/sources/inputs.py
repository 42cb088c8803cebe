"""Read the hub's input folder, which holds one Parquet file or folder ``<name>.parquet`` per table."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larkhouse import schemas
from larkhouse.operators.contracts import require_columns
from larkhouse.session import require_utc
from larkhouse.sources import files
from larkhouse.sources.literals import no_rows

INPUT_SCHEMAS = {
    "detections": schemas.DETECTIONS,
    "detections_export": schemas.DETECTIONS,
    "raw_telemetry": schemas.RAW_TELEMETRY,
    "telemetry_export": schemas.RAW_TELEMETRY,
    "species_labels": schemas.LABELS,
    "taxonomy": schemas.NAME_LIST,
    "species_common_names": schemas.NAME_LIST,
    "taxonomy_payloads": schemas.TAXONOMY_PAYLOADS,
    "snapshot_files": schemas.UPLOADS,
    "expected_snapshots": schemas.EXPECTED_UPLOADS,
    "backup_manifest": schemas.BACKUP_MANIFEST,
}

# Each row of these tables holds a whole file, so use a smaller reader batch size than Spark's default of 4096.
_ROWS_PER_BATCH = {"snapshot_files": 64, "taxonomy_payloads": 16}


class Inputs(Mapping[str, DataFrame]):
    """An input folder's tables, keyed by name. Each is loaded lazily with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        require_utc(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = _scan(
                self.spark,
                self._path(name),
                INPUT_SCHEMAS[name],
                _ROWS_PER_BATCH.get(name),
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)

    def has_files(self, name: str) -> bool:
        """Return whether the table exists in the input folder."""
        return files.exists(self.spark, self._path(name))

    def as_written(self, name: str) -> DataFrame:
        """Read a table with the merged schema of its files instead of the declared schema."""
        return self.spark.read.parquet(self._path(name), mergeSchema=True)

    def checked(self, name: str) -> DataFrame:
        """Read a table after validating its files against the declared schema, which would otherwise hide drift."""
        require_columns(
            self.as_written(name).schema, INPUT_SCHEMAS[name], self._path(name)
        )
        return self[name]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def _scan(
    spark: SparkSession, path: str, schema: StructType, rows_per_batch: int | None
) -> DataFrame:
    if rows_per_batch is None:
        return spark.read.schema(schema).parquet(path)
    # A scan keeps the reader config of the session that created it, while a union uses its left input's session.
    reader_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    reader_session.conf.set("spark.sql.parquet.columnarReaderBatchSize", rows_per_batch)
    return no_rows(spark, schema).union(
        reader_session.read.schema(schema).parquet(path)
    )
