"""Helpers for columns of any type."""

from pyspark.sql import Column
from pyspark.sql.functions import col, collect_list, sort_array, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, so helpers can accept either, like Spark's built-in functions."""
    return col(column) if isinstance(column, str) else column


def collect_sorted_structs(*columns: str) -> Column:
    """Aggregate rows into a sorted array of structs. Intended for small sets of report details."""
    return sort_array(collect_list(struct(*columns)))
