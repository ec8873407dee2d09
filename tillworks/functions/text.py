"""Default values and normalization for labels and IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim, upper, when

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.policy import UNKNOWN


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter condition matching strings that are neither null nor empty."""
    return as_column(text) != ""


def first_non_empty(*columns: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return coalesce(
        *(when(is_non_empty(column), as_column(column)) for column in columns)
    )


def label(*columns: ColumnOrName, default: str = UNKNOWN) -> Column:
    """Return the first value that is neither null nor empty, or `default` if there is none."""
    return coalesce(first_non_empty(*columns), lit(default))


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def folded(text: ColumnOrName) -> Column:
    """Trim and uppercase a string, so comparisons ignore case and surrounding spaces."""
    return upper(trim(text))


def without_float_suffix(identifier: ColumnOrName) -> Column:
    """Strip the single trailing `.0` left on a numeric ID that was stored in a floating-point column."""
    return regexp_replace(identifier, r"\.0\z", "")
