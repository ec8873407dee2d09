"""Parse and merge order CSV files whose headers differ from file to file.

Each header is resolved once into column positions, which are then joined to the file's lines, so
a single large file can still be parsed in parallel.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from tillworks.functions.csv_fields import (
    field_value,
    has_unclosed_quote,
    split_fields,
    unquote,
)
from tillworks.functions.dates import parse_day
from tillworks.functions.numbers import (
    exact_sum_or_zero,
    parse_currency,
    replace_nans_with_null,
)
from tillworks.functions.text import first_non_empty, label
from tillworks.operators.dedupe import first_per_key, last_per_key
from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.operators.projection import with_column_computed_once
from tillworks.plans.sales import deduplicate_source
from tillworks.sources.conform import BYTE_ORDER_MARK
from tillworks.sources.schemas import get_column_aliases

REQUIRED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "payment_method",
)
OPTIONAL_COLUMNS = ("product_id", "quantity", "rating")
OK = "ok"


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number and column names, both original and lowercased."""
    header_text = regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", "")
    headers = first_per_key(lines, ["file_name"], ["line_no"]).select(
        "file_name",
        col("line_no").alias("header_line"),
        transform(split_fields(header_text), unquote).alias("titles"),
    )
    return headers.withColumn("lowered", transform("titles", lambda name: lower(name)))


def _header_index(aliases: Sequence[str]) -> Column:
    """Return the zero-based header index of the first matching alias, or null if none match."""
    positions = (nullif(array_position("lowered", alias), lit(0)) for alias in aliases)
    return (coalesce(*positions) - 1).cast("int")


def _has_all_columns(columns: Sequence[str]) -> Column:
    return reduce(
        Column.__and__,
        (_header_index(get_column_aliases(name)).isNotNull() for name in columns),
        lit(True),
    )


def _read_lines(
    lines: DataFrame, columns: Mapping[str, Sequence[str]], required: Sequence[str] = ()
) -> DataFrame:
    """Extract `columns` as strings from non-empty data lines, using each column's first matching alias.

    `complete` is true if the header has all `required` columns. `well_formed` is true if the line
    has the same field count as the header and no unclosed quotes.
    """
    layouts = _parse_headers(lines).select(
        "file_name",
        "header_line",
        size("titles").alias("width"),
        _has_all_columns(required).alias("complete"),
        struct(
            *(_header_index(aliases).alias(name) for name, aliases in columns.items())
        ).alias("places"),
    )
    data_lines = lookup(
        lines, materialize_join_side(layouts), "file_name", "inner"
    ).where("line_text != '' AND line_no != header_line")
    return with_column_computed_once(
        data_lines, "fields", split_fields("line_text")
    ).select(
        *lines.columns,
        "complete",
        ((size("fields") == col("width")) & ~has_unclosed_quote("fields")).alias(
            "well_formed"
        ),
        *(field_value("fields", col("places")[name]).alias(name) for name in columns),
    )


def _line_status(**error_conditions: Column) -> Column:
    """Return the name of the first failed check, or `ok`. Structural checks precede `error_conditions`."""
    checks = {
        "missing_column": ~col("complete"),
        "bad_field_count": ~col("well_formed"),
        "no_order_id": col("order_id") == "",
        **error_conditions,
    }
    return coalesce(
        *(when(condition, name) for name, condition in checks.items()), lit(OK)
    )


def resolve_headers(lines: DataFrame) -> DataFrame:
    """Map each logical column to its source column in each file's header."""
    column_mappings = (
        struct(
            lit(name).alias("logical_column"),
            _header_index(get_column_aliases(name)).alias("column_index"),
            lit(name in REQUIRED_COLUMNS).alias("required"),
        )
        for name in REQUIRED_COLUMNS + OPTIONAL_COLUMNS
    )
    resolved_df = _parse_headers(lines).select(
        "file_name",
        "titles",
        _has_all_columns(REQUIRED_COLUMNS).alias("file_usable"),
        inline(array(*column_mappings)),
    )
    source_name = get("titles", "column_index").alias("source_title")
    return resolved_df.select(
        "file_name",
        "logical_column",
        source_name,
        "column_index",
        "required",
        "file_usable",
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate data lines, returning typed values if `status` is `ok` and raw `line_text` otherwise."""
    column_exprs = {
        "order_id": col("order_id"),
        "customer_id": first_non_empty("customer_id"),
        "order_date": parse_day("order_date"),
        "total_amount": parse_currency("total_amount"),
        "payment_method": label("payment_method"),
        "quantity": parse_currency("quantity"),
        "rating": parse_currency("rating"),
    }
    typed_df = _read_lines(
        lines,
        {name: get_column_aliases(name) for name in column_exprs},
        REQUIRED_COLUMNS,
    ).withColumns(column_exprs)
    validated_df = typed_df.withColumn(
        "status",
        _line_status(bad_date=isnull("order_date"), bad_amount=isnull("total_amount")),
    )
    is_valid = col("status") == OK
    return validated_df.select(
        "file_name",
        "line_no",
        "status",
        *(when(is_valid, col(name)).alias(name) for name in column_exprs),
        when(~is_valid, col("line_text")).alias("line_text"),
    )


def compute_lenient_totals(lines: DataFrame) -> DataFrame:
    """Compute totals per payment method, using defaults for unparseable values instead of rejecting lines."""
    amount_aliases = get_column_aliases("total_amount")
    payment_aliases = get_column_aliases("payment_method")
    raw_df = _read_lines(
        lines, {alias: [alias] for alias in (*amount_aliases, *payment_aliases)}
    )
    sales = with_column_computed_once(
        raw_df, "parsed_amount", parse_currency(first_non_empty(*amount_aliases))
    )
    return sales.groupBy(label(*payment_aliases).alias("mechanism")).agg(
        count("*").alias("line_count"),
        exact_sum_or_zero("parsed_amount").cast("double").alias("revenue"),
        count_if(isnull("parsed_amount")).alias("defaulted_amounts"),
    )


def parse_amount_changes(lines: DataFrame) -> DataFrame:
    """Parse each data line as an order amount change. Valid changes have a `status` of `ok`."""
    columns = {
        name: get_column_aliases(name)
        for name in ("order_id", "customer_id", "total_amount")
    }
    changes = _read_lines(lines, columns, ["order_id", "total_amount"]).withColumns(
        {
            "customer_id": first_non_empty("customer_id"),
            "total_amount": parse_currency("total_amount"),
        }
    )
    validated_df = changes.withColumn(
        "status", _line_status(bad_amount=isnull("total_amount"))
    )
    raw_text = when(col("status") != OK, col("line_text")).alias("line_text")
    return validated_df.select("file_name", "line_no", "status", *columns, raw_text)


def get_accepted_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col("status") == OK).drop("line_text")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col("status") != OK).select(
        "file_name", "line_no", "status", "line_text"
    )


def build_initial_orders(orders: DataFrame) -> DataFrame:
    """Build the initial merge target from the first row of each order, marked as `kept`."""
    return replace_nans_with_null(deduplicate_source(orders, "order_id")).selectExpr(
        "*",
        "'kept' AS change_type",
        "CAST(NULL AS STRING) AS change_file",
        "CAST(NULL AS BIGINT) AS change_line",
    )


def merged_orders(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest valid change for each order into the order table.

    The table tracks the source file and line of each amount, so the merge is idempotent and
    older changes never overwrite newer ones.
    """
    latest_changes = last_per_key(
        get_accepted_lines(changes).drop("status"),
        ["order_id"],
        ["file_name", "line_no"],
    ).withColumnsRenamed(
        {"customer_id": "new_customer_id", "total_amount": "new_amount"}
    )
    is_insert = isnull("change_type")
    should_apply = expr(
        "file_name IS NOT NULL AND (change_file IS NULL OR (file_name, line_no) > (change_file, change_line))"
    )
    updates = {
        "customer_id": when(is_insert, col("new_customer_id")).otherwise(
            col("customer_id")
        ),
        "change_type": when(is_insert, "inserted").otherwise("updated"),
        "total_amount": col("new_amount"),
        "change_file": col("file_name"),
        "change_line": col("line_no"),
    }
    merged_df = table.join(latest_changes, "order_id", "full").withColumns(
        {
            name: when(should_apply, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
    return merged_df.select(*table.columns)
