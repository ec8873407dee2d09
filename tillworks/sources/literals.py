"""Build DataFrames from small driver-side collections, such as counts or offsets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Like `createDataFrame`, but embed the rows as plan literals to avoid starting a Python worker."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array(*structs).cast(f"array<struct<{schema}>>"))
    )
