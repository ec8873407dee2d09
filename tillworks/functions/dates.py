"""Strict date and timestamp parsing and conversion, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, trunc, when

from tillworks.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_SECONDS_BEFORE_1970 = (date(1970, 1, 1) - date.min).days * 86_400


def parse_day(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-ddTHH:mm:ss string as a TIMESTAMP_NTZ, returning null for invalid input."""
    text = as_column(text)
    return when(
        text.rlike(_DATE_PATTERN + r"T\d\d:\d\d:\d\d\z"), text.try_cast("timestamp_ntz")
    )


def is_malformed_date(text: ColumnOrName) -> Column:
    """Return true for strings that are not valid dates. Null and empty strings are missing, not malformed."""
    return coalesce(as_column(text) != "", lit(False)) & parse_day(text).isNull()


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return trunc(as_column(column).cast("date"), "month")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to whole wall-clock seconds since 1970-01-01."""
    # Measuring from year 1 keeps the interval non-negative, so the cast always rounds down.
    elapsed = as_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01'")
    return elapsed.cast("long") - _SECONDS_BEFORE_1970
