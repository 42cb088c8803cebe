"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import literal, quote
from larkhouse.functions.times import to_timestamp_ntz


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add or replace a column using a SQL expression. An existing column keeps its position."""
    return rows.withColumn(name, F.expr(expression))


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace several columns using SQL expressions, each evaluated against the input columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate an expensive struct once per row and flatten it into columns, replacing any with the same names."""
    temp_col = f"_{uuid4().hex}"
    with_struct = rows.withColumn(temp_col, F.explode(F.array(struct_col)))
    return with_struct.drop(*with_struct.schema[temp_col].dataType.names).selectExpr(
        f"* EXCEPT ({temp_col})", f"{temp_col}.*"
    )


def cast_timestamps_to_ntz(rows: DataFrame) -> DataFrame:
    """Cast every ``timestamp`` column to ``timestamp_ntz`` in UTC, the type used in tables and results."""
    for name, dtype in rows.dtypes:
        if dtype == "timestamp":
            rows = with_column(rows, name, to_timestamp_ntz(quote(name)))
    return rows


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each table, computed in a single query."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS name", "count(*) AS row_count")
        for name, df in tables.items()
    )
