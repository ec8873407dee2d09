"""The table of consumer group offsets for the event log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from tillworks.sources.event_log import EventLog
from tillworks.sources.literals import create_literal_df
from tillworks.sources.schemas import GROUP_OFFSETS, GROUP_POSITION_SCHEMA
from tillworks.sources.tables import holds, read_table


def empty_group_offsets(log: EventLog) -> DataFrame:
    return create_literal_df(log.spark, [], GROUP_POSITION_SCHEMA)


def read_group_offsets(log: EventLog, source: str) -> DataFrame:
    """Read the consumer group offsets for `log`, or return an empty DataFrame if the table does not exist.

    Offsets from another generation predate a log reset and are ignored.
    """
    if not holds(log.spark, source, GROUP_OFFSETS):
        return empty_group_offsets(log)
    matches_generation = isnull("log_generation") | (
        col("log_generation") == log.generation
    )
    return (
        read_table(log.spark, source, GROUP_OFFSETS)
        .where(matches_generation)
        .drop("log_generation")
    )


def with_log_generation(offsets: DataFrame, log: EventLog) -> DataFrame:
    """Add the `log_generation` column to `offsets` to match the stored schema."""
    return offsets.withColumn("log_generation", lit(log.generation).cast("int"))
