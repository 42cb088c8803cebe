"""Helpers for safely embedding identifiers and Python values in SQL expressions."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name, escaping any backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def literal(value: object) -> str:
    """Render a SQL literal. Floats become doubles, not decimals, and datetimes ignore the system time zone."""
    match value:
        case int():
            return str(value)
        case float():
            return f"double('{float(value)}')"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
        case datetime():
            return f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case timedelta():
            return f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS"
    raise TypeError(f"no SQL constant stands for {value!r}")


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build an IN predicate over literal ``choices``; null if the value is null."""
    in_list = ", ".join(map(literal, choices))
    return (
        f"({value} IN ({in_list}))" if in_list else f"IF({value} IS NULL, NULL, false)"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return f"({' OR '.join(f'({condition})' for condition in conditions) or 'false'})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return f"({' AND '.join(f'({condition})' for condition in conditions) or 'true'})"


def evaluate_once(value: str) -> str:
    """Wrap an expensive select expression so that Catalyst cannot inline it into downstream filters."""
    return f"explode(array({value}))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so that a lambda in ``body`` does not recompute it for each element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods that do not accept SQL strings, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]
