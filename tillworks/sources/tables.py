"""Locate and read input tables.

A *source* is a directory containing `<table>.parquet` or `<table>.csv` (each a file or a directory
of files), a comma-separated list of such directories searched in order, or a JDBC URL.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, struct

from tillworks import storage
from tillworks.errors import SourceError, summarize_error
from tillworks.session import run_concurrently
from tillworks.sources.conform import (
    conform_to_schema,
    has_file_row_column,
    with_file_row_numbers,
)
from tillworks.sources.csv_files import read_large_csv
from tillworks.sources.database import Database, is_database
from tillworks.sources.schemas import CUSTOMERS, FILE_ROW, ORDERS, PRODUCTS, Table

_FORMATS = ("parquet", "csv")


def find(spark: SparkSession, source: str, file_names: Sequence[str]) -> str | None:
    """Return the path of the first of `file_names` found in the source directories, or None."""
    if is_database(source):
        return None
    paths = (
        f"{folder.rstrip('/')}/{file_name}"
        for folder in source.split(",")
        for file_name in file_names
    )
    return next(
        filter(None, (storage.find_committed_path(spark, path) for path in paths)), None
    )


def _candidate_file_names(table: Table, formats: Sequence[str]) -> list[str]:
    return [f"{name}.{extension}" for name in table.names for extension in formats]


def holds(spark: SparkSession, source: str, table: Table) -> bool:
    """Return whether the table exists in the source. Database sources are assumed to contain it."""
    return (
        is_database(source)
        or find(spark, source, _candidate_file_names(table, _FORMATS)) is not None
    )


def locate(
    spark: SparkSession, source: str, table: Table, formats: Sequence[str] = _FORMATS
) -> str:
    """Return the table's path, or raise a `SourceError` listing the expected file names."""
    file_names = _candidate_file_names(table, formats)
    path = find(spark, source, file_names)
    if path is None:
        source_label = "a database source" if is_database(source) else source
        raise SourceError(
            f"Missing source {table.name}: {source_label} holds none of {', '.join(file_names)}."
        )
    return path


def is_parquet(spark: SparkSession, source: str, table: Table) -> bool:
    return not is_database(source) and locate(spark, source, table).endswith(".parquet")


def _open(spark: SparkSession, source: str, table: Table) -> DataFrame:
    if is_database(source):
        return Database(spark, source).read(table)
    path = locate(spark, source, table)
    try:
        if path.endswith(".csv"):
            df = read_large_csv(spark, path, "_row_number")
            return (
                df
                if has_file_row_column(df)
                else df.withColumnRenamed("_row_number", FILE_ROW)
            )
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise SourceError(
            f"Cannot read {table.name} from {path}: {summarize_error(error)}"
        ) from error


def scan_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, for a single pass that does not depend on row order."""
    return conform_to_schema(_open(spark, source, table), table)


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, plus `file_row` if it is one of the source files."""
    raw_df = _open(spark, source, table)
    if table.key and not has_file_row_column(raw_df):
        file_split = struct("_metadata.file_path", "_metadata.file_block_start")
        raw_df = with_file_row_numbers(
            raw_df, spark_partition_id() if is_database(source) else file_split
        )
    return conform_to_schema(raw_df, table)


def read_orders(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, ORDERS)


def read_shop_tables(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read orders, customers and products, reporting all unreadable tables in a single `SourceError`."""

    def try_read_table(table: Table) -> DataFrame | SourceError:
        try:
            return read_table(spark, source, table)
        except SourceError as error:
            return error

    results = run_concurrently(
        spark,
        *(partial(try_read_table, table) for table in (ORDERS, CUSTOMERS, PRODUCTS)),
    )
    error_messages = [
        str(result) for result in results if isinstance(result, SourceError)
    ]
    if error_messages:
        raise SourceError(" ".join(error_messages))
    return tuple(results)
