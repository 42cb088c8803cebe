"""Schema contracts: validate a table's column names and types against its declared schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from larkhouse.errors import SchemaMismatchError
from larkhouse.functions.sql import quote


class ColumnCheckResult(NamedTuple):
    """Validation result for one column; ``status`` is ``ok``, ``missing``, ``unexpected`` or ``wrong_type``."""

    column_name: str
    declared_type: str | None
    actual_type: str | None
    status: str


def check_contract(actual: StructType, declared: StructType) -> list[ColumnCheckResult]:
    """Return a check result for every column in either schema, ignoring column order and nullability."""
    declared_types, actual_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (declared, actual)
    )

    def get_status(name: str) -> str:
        if name not in actual_types:
            return "missing"
        if name not in declared_types:
            return "unexpected"
        return "ok" if declared_types[name] == actual_types[name] else "wrong_type"

    return [
        ColumnCheckResult(
            name, declared_types.get(name), actual_types.get(name), get_status(name)
        )
        for name in declared_types | actual_types
    ]


def require_columns(
    actual: StructType, declared: StructType, dataset_name: str
) -> None:
    """Raise ``SchemaMismatchError`` if any columns violate the declared schema, listing all of them."""
    violations = [
        f"{result.column_name} is {result.status} (declared {result.declared_type}, found {result.actual_type})"
        for result in check_contract(actual, declared)
        if result.status != "ok"
    ]
    if violations:
        raise SchemaMismatchError(f"{dataset_name}: {'; '.join(violations)}")


def conform_to_schema(
    df: DataFrame, declared: StructType, dataset_name: str
) -> DataFrame:
    """Validate column names and types, then return the DataFrame with its columns in the declared order."""
    require_columns(df.schema, declared, dataset_name)
    return (
        df
        if df.columns == declared.names
        else df.selectExpr(*map(quote, declared.names))
    )
