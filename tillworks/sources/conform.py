"""Conform raw file or database data to a declared table schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from tillworks.errors import SourceError
from tillworks.functions.numbers import null_to_zero, parse_currency
from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.sources.schemas import FILE_ROW, Table, get_column_aliases
from tillworks.storage import materialize

BYTE_ORDER_MARK = "\ufeff"


def conform_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    """Rename, reorder and cast the columns of `raw_df` to match the table's schema.

    Column names are matched case-insensitively. A missing optional column is filled with nulls; a missing
    required column raises `SourceError`. For tables with a key, `file_row` is preserved if present.
    """
    columns = (
        {**table.columns, FILE_ROW: "bigint"}
        if table.key and has_file_row_column(raw_df)
        else table.columns
    )
    if raw_df.dtypes == list(columns.items()):
        return raw_df
    available = {
        name.lstrip(BYTE_ORDER_MARK).lower(): (name, dtype)
        for name, dtype in reversed(raw_df.dtypes)
    }
    matched = {
        name: next(
            (available[a] for a in get_column_aliases(name) if a in available), None
        )
        for name in columns
    }
    missing = [name for name in table.required if matched[name] is None]
    if missing:
        raise SourceError(
            f"{table.name} lacks the required columns {missing}; it has {raw_df.columns}."
        )
    return raw_df.select(
        [
            (
                _cast_column(*matched[name], dtype)
                if matched[name]
                else lit(None).cast(dtype)
            ).alias(name)
            for name, dtype in columns.items()
        ]
    )


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    column = col(f"`{name}`")
    if source_type == "string" and target_type in ("bigint", "double"):
        return coalesce(
            column.try_cast(target_type), parse_currency(column).try_cast(target_type)
        )
    return column.try_cast(target_type)


def has_file_row_column(raw_df: DataFrame) -> bool:
    return FILE_ROW in (name.lower() for name in raw_df.columns)


def with_file_row_numbers(raw_df: DataFrame, split: Column) -> DataFrame:
    """Add 1-based row numbers, ordered by input split and then by read order within the split.

    `split` identifies each row's input split. The scan is materialized once, so the numbers
    are stable and later passes read splittable Parquet instead of parsing the input again.
    """
    rows = materialize(
        raw_df.withColumns({"_split": split, "_place": monotonically_increasing_id()})
    )
    splits = rows.groupBy("_split").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    rows_before = F.sum("_rows").over(
        Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = materialize_join_side(
        splits.select(
            "_split", (null_to_zero(rows_before) + 1 - col("_first")).alias("_shift")
        )
    )
    numbered = lookup(rows, offsets, "_split").withColumn(
        FILE_ROW, col("_place") + col("_shift")
    )
    return numbered.drop("_split", "_place", "_shift")
