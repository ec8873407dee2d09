"""Order-independent sums and lenient number parsing."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    nanvl,
    raise_error,
    rint,
    translate,
    trim,
    try_divide,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column

EXACT_DECIMAL_TYPE = "decimal(26,6)"
_MILLIONTH = Decimal("0.000001")
_LONG_LIMIT = float(2**63)


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(as_column(value), lit(None))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def exact_sum(value: ColumnOrName) -> Column:
    """Sum a double column as a decimal with scale 6, returning null if there are no values.

    Whole units and millionths are summed separately as longs. This is as fast as a floating-point
    sum (casting every row to decimal is over ten times slower) and gives the same result under any
    partitioning. Only null and NaN are skipped: a value or sum that overflows a long (about 9e18)
    fails the job.
    """
    value = as_column(value)
    overflow_error = raise_error(
        concat(lit("Cannot add up the amount "), value.cast("string"), lit(" exactly."))
    )
    whole_units = when(F.abs(value) < _LONG_LIMIT, rint(value)).when(
        nan_to_null(value).isNotNull(), overflow_error
    )
    millionths = rint((value - whole_units) * 1e6)
    return (
        F.sum(whole_units.cast("long"))
        + F.sum(millionths.cast("long")) * lit(_MILLIONTH)
    ).cast(EXACT_DECIMAL_TYPE)


def exact_sum_or_zero(value: ColumnOrName) -> Column:
    """Return `exact_sum`, or 0 if there are no values."""
    return null_to_zero(exact_sum(value))


def value_count(value: ColumnOrName) -> Column:
    """Count the values included in `exact_sum`: those that are neither null nor NaN."""
    return count(nan_to_null(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is null or 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to the nearest cent, for ranking and comparing revenue."""
    return F.round(as_column(amount).try_cast(EXACT_DECIMAL_TYPE), 2)


def percent_of(amount: ColumnOrName, revenue: ColumnOrName) -> Column:
    """Return `amount` as a percentage of `revenue`, or null if `revenue` rounds to less than one cent."""
    return when(round_to_cents(revenue) > 0, safe_divide(amount, revenue) * 100)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type used in job results."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def parse_currency(text: ColumnOrName) -> Column:
    """Parse an amount such as `₹1,234.50` or `-12`, returning null for invalid input."""
    cleaned = trim(translate(text, ",₹", ""))
    return when(cleaned.rlike(r"\A-?\d+(\.\d+)?\z"), cleaned.cast("double"))
