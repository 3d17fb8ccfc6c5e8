"""Small helpers shared by all column expressions."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def null_safe_isin(column: ColumnOrName, values: Collection) -> Column:
    """Like `isin`, but None in `values` matches null. Still supports partition pruning."""
    column = as_column(column)
    in_values = column.isin(sorted(value for value in values if value is not None))
    return in_values | column.isNull() if None in values else in_values
