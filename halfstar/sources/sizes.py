"""Estimate a DataFrame's in-memory size as the build side of a hash join.

File size is a poor proxy: fifty million consecutive IDs compress to a third of a megabyte.
"""

from collections.abc import Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

HASH_ENTRY_BYTES = 32
FIELD_BYTES = 8

# Logical plan operators that never increase the row count.
_NON_EXPANDING_OPERATORS = frozenset(
    {"Project", "Filter", "Aggregate", "Window", "Sort"}
)

_size_stats_by_path: dict[str, tuple[int, Mapping[str, int]]] = {}
_measured_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return an upper bound in bytes from write-time statistics, falling back to an extra scan."""
    if df not in _measured_sizes:
        bound = _size_bound_from_stats(df)
        _measured_sizes[df] = _measure_size(df) if bound is None else bound
    return _measured_sizes[df]


def row_size_sql(df: DataFrame) -> str:
    """Build a SQL expression for the size of a row in bytes."""
    return " + ".join([f"{_fixed_row_bytes(df)}L", *variable_width_sql(df).values()])


def variable_width_sql(df: DataFrame) -> dict[str, str]:
    """Map each variable-width column to a SQL expression for the size of its value in bytes."""
    widths = {
        field.name: _width(f"`{field.name}`", field.dataType) for field in df.schema
    }
    return {name: width for name, width in widths.items() if width}


def record_size(path: str, row_count: int, column_bytes: Mapping[str, int]) -> None:
    """Record a table's row count and `variable_width_sql` totals by its unique directory name."""
    _size_stats_by_path[path.rpartition("/")[2]] = row_count, column_bytes


def _size_bound_from_stats(df: DataFrame) -> int | None:
    plan = leaf = df._jdf.queryExecution().analyzed()
    while leaf.nodeName() in _NON_EXPANDING_OPERATORS:
        leaf = leaf.child()
    if (
        leaf.nodeName() != "LogicalRelation"
        or leaf.relation().toString().lower() != "parquet"
    ):
        return None
    stats = _size_stats_by_path.get(
        leaf.relation().location().rootPaths().head().getName()
    )
    if stats is None:
        return None
    row_count, column_bytes = stats
    widths = variable_width_sql(df)
    attributes = (plan.output().apply(df.columns.index(name)) for name in widths)
    if not widths.keys() <= column_bytes.keys():
        return None
    if not all(leaf.outputSet().contains(attribute) for attribute in attributes):
        return None
    return row_count * _fixed_row_bytes(df) + sum(column_bytes[name] for name in widths)


def _measure_size(df: DataFrame) -> int:
    return df.selectExpr(f"sum({row_size_sql(df)})").first()[0] or 0


def _fixed_row_bytes(df: DataFrame) -> int:
    return HASH_ENTRY_BYTES + FIELD_BYTES * len(df.columns)


def _width(expr: str, data_type: DataType) -> str | None:
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce({FIELD_BYTES}L + octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_widths = [
            _width(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        ]
        return " + ".join(
            [f"{FIELD_BYTES * (len(field_widths) + 1)}L", *filter(None, field_widths)]
        )
    if isinstance(data_type, ArrayType):
        array_width = f"{FIELD_BYTES}L * (2 + array_size({expr}))"
        element_width = _width("element", data_type.elementType)
        if element_width:
            array_width += (
                f" + aggregate({expr}, 0L, (bytes, element) -> bytes + {element_width})"
            )
        return f"coalesce({array_width}, 0)"
    return None
