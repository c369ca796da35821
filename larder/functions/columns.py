"""Small helpers for building column expressions."""

from collections.abc import Collection, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def coalesce_renamed(*names: str) -> Column:
    """Coalesce the names a column has had across schema versions. Names listed first take precedence."""
    return F.coalesce(*names)


def mapped(
    column: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up column values in a small mapping. Unmapped values and nulls return ``default``."""
    result = F.lit(default)
    for key, value in mapping.items():
        result = F.when(as_column(column) == key, F.lit(value)).otherwise(result)
    return result


def is_on_days(column: str, days: Collection[date | None]) -> Column:
    """Return whether a date or timestamp falls on one of ``days``. Never null: ``None`` in ``days`` matches nulls.

    The IN list is built as a SQL string because ``isin`` makes several JVM calls per value, for hundreds of dates.
    """
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day)
    in_days = (
        F.expr(f"date(`{column}`) IN ({date_literals})")
        if date_literals
        else F.lit(False)
    )
    return (
        F.col(column).isNull() | in_days
        if None in days
        else F.col(column).isNotNull() & in_days
    )
