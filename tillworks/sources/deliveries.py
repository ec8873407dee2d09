"""Readers for files delivered by upstream teams: order CSV files and per-customer rollups."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillworks.errors import SourceError
from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.sources.conform import conform_to_schema, with_file_row_numbers
from tillworks.sources.csv_files import read_csv
from tillworks.sources.schemas import FILE_ROW, ORDER_CSV_LINES, REVENUE_EXPORTS, ROLLUP
from tillworks.sources.tables import find, holds, read_table

DELIVERY_FOLDER = "order_csv"
EXPORT_SYSTEMS = ("baseline", "batch", "stream", "service")
UNDATED_EXPORT_MONTH = "all"


def read_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the delivered order files as (file_name, line_no, line_text) rows.

    Reads the raw files in the source's `order_csv` folder. If that folder does not exist, falls back to
    the table that stores one row per line.
    """
    folder = find(spark, source, [DELIVERY_FOLDER])
    if folder is None:
        return read_table(spark, source, ORDER_CSV_LINES)
    raw_df = spark.read.text(folder).select(
        "value", "_metadata.file_name", "_metadata.file_block_start"
    )
    lines = with_file_row_numbers(raw_df, struct("file_name", "file_block_start"))
    first_rows = lines.groupBy("file_name").agg(F.min(FILE_ROW).alias("first_row"))
    return lookup(lines, materialize_join_side(first_rows), "file_name").select(
        "file_name",
        (col(FILE_ROW) - col("first_row") + 1).alias("line_no"),
        col("value").alias("line_text"),
    )


def rollup_file_name(system: str) -> str:
    return f"{system}_{ROLLUP.name}.csv"


def read_rollup_files(
    spark: SparkSession, source: str, systems: Sequence[str]
) -> DataFrame:
    """The rows of each system's `<system>_customer_revenue.csv`, told apart by `export_system`."""
    paths = {
        system: find(spark, source, [rollup_file_name(system)]) for system in systems
    }
    missing = [
        rollup_file_name(system) for system, path in paths.items() if path is None
    ]
    if missing:
        raise SourceError(f"Missing rollup files in {source}: {', '.join(missing)}.")
    rollups = (
        conform_to_schema(read_csv(spark, path), ROLLUP).withColumn(
            "export_system", lit(system)
        )
        for system, path in paths.items()
    )
    return reduce(DataFrame.unionByName, rollups)


def read_exports(
    spark: SparkSession, source: str, required: Sequence[str]
) -> DataFrame:
    """Read the rollups to reconcile from per-system CSV files, or from the export table if there are none.

    When reading from files, every system in `required` must have one.
    """
    delivered = [
        system
        for system in EXPORT_SYSTEMS
        if find(spark, source, [rollup_file_name(system)])
    ]
    if not delivered and holds(spark, source, REVENUE_EXPORTS):
        return read_table(spark, source, REVENUE_EXPORTS)
    return read_rollup_files(spark, source, sorted({*required, *delivered})).fillna(
        UNDATED_EXPORT_MONTH, ["export_month"]
    )
