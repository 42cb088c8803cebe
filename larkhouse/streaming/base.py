"""Common streaming job logic: reading an inbox, checkpointing, and applying micro-batches."""

from abc import ABC, abstractmethod
from datetime import timedelta
from threading import RLock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larkhouse.errors import ConfigurationError
from larkhouse.functions.times import to_whole_seconds
from larkhouse.rules import DEFAULT_RULES, Rules
from larkhouse.session import require_utc
from larkhouse.sources import files
from larkhouse.sources.inputs import INPUT_SCHEMAS
from larkhouse.sources.partitions import DEFAULT_LAYOUT, Layout
from larkhouse.sources.scratch import materialize, scratch_scope


def read_inbox(
    spark: SparkSession, folder: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``<folder>/<name>``, using that input's declared schema."""
    files.make_folder(spark, f"{folder}/{name}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(f"{folder}/{name}")


class TableStream(ABC):
    """A streaming job that applies micro-batches to the tables under its folder, which also holds its checkpoint.

    Spark can replay the last micro-batch after a restart, so ``apply`` must be idempotent.
    """

    inputs: ClassVar[tuple[str, ...]]
    arrival_order: ClassVar[str] = "received_at"
    output_mode: ClassVar[str] = "append"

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
        self.inbox = f"{self.folder}/inbox"
        self._writing = RLock()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to process from one source stream per name in ``inputs``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output table."""

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without the trigger interval ``every``, it processes available data and stops."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._writing, scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        self._require_first_layout()
        trigger = (
            {"processingTime": f"{to_whole_seconds(every)} seconds"}
            if every
            else {"availableNow": True}
        )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def _require_first_layout(self) -> None:
        """Record the initial layout and reject changes, which would make the job read state from wrong partitions."""
        layout_path = f"{self.folder}/layout"
        layout = f"{self.layout.grain} in {self.layout.buckets} buckets"
        stored_layout = files.read_small_file(self.spark, layout_path)
        if not stored_layout:
            files.write_note(self.spark, layout_path, layout)
        elif stored_layout != layout:
            raise ConfigurationError(
                f"{self.folder} is stored by {stored_layout}, not by {layout}"
            )

    def _staged(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch for reuse, moving it from the streaming query's session to the job's session."""
        return materialize(batch_df, self.spark)
