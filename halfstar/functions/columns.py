"""Small helpers for building expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as `agg` that do not accept strings."""
    return [F.expr(expression) for expression in expressions]


def double(value: float | None) -> str:
    """Format a number as a full-precision SQL double literal; a bare 2.5 would be a decimal."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"
