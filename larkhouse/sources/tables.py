"""Parquet tables with atomic commits, so that an interrupted job never leaves a partial update.

Writes go to inactive folders and become visible only once the ``current.json`` pointer file references them. Each
partition alternates between two base folders, slots 0 and 1, so at most two copies of it exist on disk. Appended rows
go to slots 2, 3, ... until the partition is next rewritten. A table supports one writer at a time, and a reader's
snapshot stays valid until the second subsequent write.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larkhouse.errors import ConfigurationError, EmptySourceError
from larkhouse.functions.sql import is_in
from larkhouse.operators.contracts import conform_to_schema, require_columns
from larkhouse.operators.lookups import reads_little
from larkhouse.sources import files
from larkhouse.sources.literals import no_rows
from larkhouse.sources.partitions import (
    PARTITION,
    Partitioning,
    chosen,
    folder_writer,
    list_partition_values,
    collect_partition_values,
)

POINTER_FILE = "current.json"

# ``compact`` rewrites a partition once it has more than this many folders.
MAX_PIECES = 16

# Skip the shuffle if a write yields at most FILES_PER_PARTITION files per partition, plus one per ROWS_PER_FILE rows.
FILES_PER_PARTITION = 32
ROWS_PER_FILE = 100_000

# The partition name used for an unpartitioned table.
_DEFAULT_PARTITION = "all"

RunId = int | str | None


@dataclass(frozen=True)
class _TableState:
    """The metadata in ``current.json``. ``changed`` maps each partition to the ``version`` that last modified it."""

    columns: dict | None = None
    partition: str | None = None
    pieces: dict[str, list[int]] = field(default_factory=dict)
    changed: dict[str, int] = field(default_factory=dict)
    version: int = 0
    run: RunId = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table whose declared schema is enforced on every write. Partitioning is optional for small tables."""

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None

    @property
    def partition(self) -> str:
        """The SQL expression for a row's partition name."""
        return (
            self.partitioning.name if self.partitioning else f"'{_DEFAULT_PARTITION}'"
        )

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self._state().columns is not None

    def required(self) -> "Table":
        """Return this table, or raise if it does not exist, so that a mistyped path is not read as an empty dataset."""
        if not self.exists():
            raise EmptySourceError(f"{self.path} holds no table")
        return self

    def partitions(self) -> list[str]:
        """List the stored partitions in chronological order."""
        return sorted(self._as_declared().pieces)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """List the partitions that ``rows`` map to."""
        return collect_partition_values(rows, self.partition)

    def last_run(self) -> RunId:
        """Return the run or micro-batch ID of the last commit, which is used to make restarts idempotent."""
        return self._state().run

    def changed_since(self, version: int) -> tuple[int, list[str]]:
        """Return the current version and the partitions that were written or emptied after ``version``."""
        state = self._as_declared()
        return state.version, [
            name
            for name, last_version in state.changed.items()
            if last_version > version
        ]

    def folders(self) -> list[str]:
        """List the data folders of the current version, for external readers."""
        return self._paths(self._state().pieces)

    def sizes(self, partitions: Collection[str]) -> dict[str, int]:
        """Return the on-disk size in bytes of each given partition, or 0 if it does not exist."""
        partition_slots = self._state().pieces
        folders = {
            name: self._paths({name: partition_slots.get(name, [])})
            for name in partitions
        }
        return {
            name: sum(files.size(self.spark, folder) for folder in paths)
            for name, paths in folders.items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. The result is empty if the table was never written."""
        state = self._state()
        schema = StructType.fromJson(state.columns) if state.columns else self.schema
        return self._rows(
            {name: state.pieces[name] for name in chosen(state.pieces, partitions)},
            schema,
        )

    def replace(
        self,
        rows: DataFrame,
        audit: Callable[[DataFrame], object] | None = None,
        run: RunId = None,
        regroup: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back.

        ``audit`` runs on the staged rows before the commit. If it raises, the table is unchanged.
        """
        draft = self.draft(rows, regroup)
        staged_df = draft.read()
        if audit:
            audit(staged_df)
        draft.commit(run)
        return staged_df

    def copy_in(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table like ``replace``, shuffling only if needed. ``rows`` should be cheap to scan twice."""
        return self.replace(rows, regroup=not self.takes_as_they_come(rows))

    def takes_as_they_come(self, rows: DataFrame) -> bool:
        """Return whether the input is large and yields few enough files unshuffled, at one per task and partition."""
        if reads_little(rows):
            return False
        file_groups = rows.selectExpr(
            f"{self.partition} AS name", "spark_partition_id() AS task"
        ).groupBy("name", "task")
        max_files_expr = f"{FILES_PER_PARTITION} * count(DISTINCT name) + sum(count) / {ROWS_PER_FILE}"
        return bool(
            file_groups.count().selectExpr(f"count(*) <= {max_files_expr}").first()[0]
        )

    def draft(self, rows: DataFrame, regroup: bool = True) -> "Draft":
        """Stage a full overwrite. If ``regroup`` is False, the rows must already be clustered by partition."""
        state = self._state()
        written_slots = self._write(
            rows,
            {name: 1 for name, slots in state.pieces.items() if slots[0] == 0},
            True,
            regroup,
        )
        return self._draft(
            state, written_slots, written_slots, [*state.pieces, *written_slots]
        )

    def draft_change(
        self,
        rows: DataFrame,
        replacing: Collection[str],
        adding: Collection[str] = (),
        regroup: bool = True,
    ) -> "Draft":
        """Stage a write that overwrites the partitions in ``replacing`` and appends to those in ``adding``.

        The rows may be derived from this table. The write fails if a row belongs to an unlisted partition.
        """
        state = self._as_declared()
        if state.columns:
            require_columns(rows.schema, StructType.fromJson(state.columns), self.path)
        target_slots = {
            name: len(state.pieces[name]) + 1 if name in state.pieces else 0
            for name in adding
        }
        target_slots |= {name: 1 - state.pieces.get(name, [1])[0] for name in replacing}
        written_slots = (
            self._write(rows, target_slots, False, regroup) if target_slots else {}
        )
        retained_slots = {
            name: state.pieces[name] for name in state.pieces.keys() - set(replacing)
        }
        partition_slots = retained_slots | {
            name: retained_slots.get(name, []) + slots
            for name, slots in written_slots.items()
        }
        return self._draft(state, partition_slots, written_slots, target_slots)

    def compact(self, max_pieces: int = MAX_PIECES) -> None:
        """Rewrite each partition that appends have fragmented into more than ``max_pieces`` folders."""
        state = self._state()
        if fragmented := [
            name for name, slots in state.pieces.items() if len(slots) > max_pieces
        ]:
            self.draft_change(self.read(fragmented), fragmented).commit(state.run)

    def _state(self) -> _TableState:
        return _TableState(
            **json.loads(
                files.read_small_file(self.spark, f"{self.path}/{POINTER_FILE}") or "{}"
            )
        )

    def _as_declared(self) -> _TableState:
        state = self._state()
        if state.columns and state.partition != self.partition:
            raise ConfigurationError(
                f"{self.path} is stored in other partitions; name its layout, or replace it whole"
            )
        return state

    def _draft(
        self,
        state: _TableState,
        partition_slots: dict,
        written_slots: dict,
        modified: Collection[str],
    ) -> "Draft":
        version = state.version + bool(modified)
        partition_versions = state.changed | dict.fromkeys(modified, version)
        return Draft(
            self,
            _TableState(
                self.schema.jsonValue(),
                self.partition,
                partition_slots,
                partition_versions,
                version,
            ),
            written_slots,
        )

    def _write(
        self,
        rows: DataFrame,
        slots: Mapping[str, int],
        allow_unlisted: bool,
        regroup: bool,
    ) -> dict[str, list[int]]:
        """Write each partition to its slot, or to slot 0 if unlisted and allowed. Return the slots written."""
        rows = conform_to_schema(rows, self.schema, self.path)
        if not self.partitioning:
            written_slots = {_DEFAULT_PARTITION: [slots.get(_DEFAULT_PARTITION, 0)]}
            self._write_folder(
                rows, files.claim_output_path(self.spark, *self._paths(written_slots))
            )
            return written_slots

        partitions_by_slot = defaultdict(list)
        for name, slot in slots.items():
            partitions_by_slot[slot].append(name)
        slot = (
            "'0'"
            if allow_unlisted
            else f"raise_error('rows fall in ' || {self.partition} || ', which is not listed')"
        )
        for slot_id, partitions in partitions_by_slot.items():
            slot = f"IF({is_in(self.partition, partitions)}, '{slot_id}', {slot})"
        root = files.claim_output_path(self.spark, f"{self.path}/data")

        def list_target_files() -> dict[str, list[str]]:
            parsed_folders = (
                folder.rpartition(".")
                for folder in list_partition_values(self.spark, root)
            )
            return {
                name: files.list_names(
                    self.spark, f"{root}/{PARTITION}={name}.{slot_id}"
                )
                for name, _, slot_id in parsed_folders
                if int(slot_id) == slots.get(name, 0 if allow_unlisted else None)
            }

        # Dynamic overwrite replaces only the folders that receive rows, and every write generates new file names.
        files_before = list_target_files()
        writer = folder_writer(rows, f"concat({self.partition}, '.', {slot})", regroup)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            root, mode="overwrite"
        )
        return {
            name: [slots.get(name, 0)]
            for name, file_names in list_target_files().items()
            if file_names != files_before.get(name)
        }

    def _paths(self, partition_slots: Mapping[str, list[int]]) -> list[str]:
        return [
            (
                f"{self.path}/v{slot}"
                if name == _DEFAULT_PARTITION
                else f"{self.path}/data/{PARTITION}={name}.{slot}"
            )
            for name, slots in sorted(partition_slots.items())
            for slot in slots
        ]

    def _rows(
        self, partition_slots: Mapping[str, list[int]], schema: StructType
    ) -> DataFrame:
        return (
            self._scan(self._paths(partition_slots), schema)
            if partition_slots
            else no_rows(self.spark, schema)
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _write_folder(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder, mode="overwrite")


@dataclass(frozen=True)
class Draft:
    """A staged change that is fully written but not yet committed. The table's next draft invalidates it."""

    table: Table
    _state: _TableState
    _written: dict[str, list[int]]

    def read(self) -> DataFrame:
        """Read the full table as it will be after the commit."""
        return self.table._rows(self._state.pieces, self.table.schema)

    def written(self) -> DataFrame:
        """Read only the rows written by this change."""
        return self.table._rows(self._written, self.table.schema)

    def written_bytes(self) -> int:
        """Return the total size in bytes of the files written by this change."""
        return sum(
            files.size(self.table.spark, folder)
            for folder in self.table._paths(self._written)
        )

    def commit(self, run: RunId = None) -> None:
        """Commit the change atomically across all of its partitions."""
        state_json = json.dumps(asdict(replace(self._state, run=run)))
        files.write_note(
            self.table.spark, f"{self.table.path}/{POINTER_FILE}", state_json
        )


@dataclass(frozen=True, eq=False)
class AppendOnlyTable:
    """A plain partitioned Parquet table whose rows are immutable once written."""

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, without listing the files in other partitions."""
        folders = [
            f"{self.path}/{PARTITION}={name}"
            for name in chosen(list_partition_values(self.spark, self.path), partitions)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else no_rows(self.spark, self.schema)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing data."""
        folder_writer(
            conform_to_schema(rows, self.schema, self.path), self.partitioning.name
        ).parquet(self.path, mode="append")


def require_non_empty(rows: DataFrame, source_name: str) -> DataFrame:
    """Return ``rows``, or raise if it is empty, since an empty full load always indicates an upstream failure."""
    if rows.isEmpty():
        raise EmptySourceError(f"{source_name} has no rows")
    return rows


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, using their schema, and read them back."""
    return Table(rows.sparkSession, path, rows.schema).replace(rows)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the Parquet ``Table`` at ``path``."""
    return Table(spark, path, StructType()).required().read()


def export_parquet(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Export rows to plain ``<name>.parquet`` for external tools, overwriting any prior export, and read them back."""
    path = files.claim_output_path(rows.sparkSession, f"{folder}/{name}.parquet")
    rows.write.parquet(path, mode="overwrite", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
