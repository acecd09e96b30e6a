"""Helpers for building Spark SQL expression strings."""

import math
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

INFINITY = "double('inf')"


def double(value: float) -> str:
    """Return a SQL double literal that round-trips exactly."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def interval(duration: timedelta) -> str:
    """Return a SQL interval literal with microsecond precision."""
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def comma_separated(items: Iterable[object]) -> str:
    """Join the items into a comma-separated argument list."""
    return ", ".join(map(str, items))


def prefix_columns(prefix: str, names: Iterable[str]) -> tuple[str, ...]:
    """Add a prefix to each column name."""
    return tuple(prefix + name for name in names)


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]
