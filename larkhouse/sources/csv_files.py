"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larkhouse.operators.frames import union_by_name
from larkhouse.sources import files
from larkhouse.sources.tables import POINTER_FILE, Table

# By default Spark escapes with a backslash and trims values on write.
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_HEADER_BYTES = 1 << 16


def scan_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read CSV files, inferring the schema unless one is provided. Empty fields are read as null.

    The read fails on a malformed line or a header that does not match the schema. Line breaks inside quoted fields
    are preserved, whether the file uses CRLF or LF line endings.
    """

    def read(paths: str | list[str], line_sep: str | None = None) -> DataFrame:
        reader = spark.read.options(
            **_RFC_4180_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
        )
        return reader.csv(
            paths, schema=schema, inferSchema=schema is None, lineSep=line_sep
        )

    # When Spark auto-detects CRLF line endings, it also converts CRLF inside quoted fields to LF.
    autodetected_df = read(path)
    paths_by_line_sep = {}
    for file_path in map(unquote, autodetected_df.inputFiles()):
        header = files.read_first_bytes(spark, file_path, _MAX_HEADER_BYTES).partition(
            b"\n"
        )[0]
        is_crlf = header.endswith(b"\r") and b"\0" not in header
        paths_by_line_sep.setdefault("\r\n" if is_crlf else None, []).append(file_path)
    return (
        union_by_name(read(paths, sep) for sep, paths in paths_by_line_sep.items())
        if any(paths_by_line_sep)
        else autodetected_df
    )


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a folder of CSV files whose values round-trip through ``scan_csv``."""
    df.write.options(**_RFC_4180_OPTIONS).csv(path, mode=mode)


class CsvTable(Table):
    """An unpartitioned table stored as CSV, for lists that are viewed and edited by hand."""

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return scan_csv(self.spark, folders, schema)

    def _write_folder(self, df: DataFrame, folder: str) -> None:
        write_csv(df, folder, "overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, a folder of CSV files, or the current version of the ``CsvTable`` at ``path``."""
    is_table = POINTER_FILE in files.list_names(spark, path)
    return (
        CsvTable(spark, path, schema).read()
        if is_table
        else scan_csv(spark, path, schema)
    )
