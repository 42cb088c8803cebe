"""Column names that start with an underscore are reserved for the operators' temporary columns.

Input data may also have such columns, such as ``_id`` and ``_source`` in a document store export. These are prefixed
while an operator runs, so that they neither collide with its temporary columns nor get dropped with them.
"""

from uuid import uuid4

from pyspark.sql import DataFrame

_PREFIX = f"own{uuid4().hex}"


def alias(name: str) -> str:
    """Return the name that an input column has after ``prefix_reserved_columns``."""
    return _PREFIX + name if name.startswith("_") else name


def prefix_reserved_columns(df: DataFrame) -> DataFrame:
    """Prefix column names that start with an underscore to avoid collisions with temporary columns."""
    return df.toDF(*map(alias, df.columns))


def restore_column_names(df: DataFrame) -> DataFrame:
    """Restore the original names of prefixed columns. Call this after dropping the temporary columns."""
    return df.toDF(*(name.removeprefix(_PREFIX) for name in df.columns))
