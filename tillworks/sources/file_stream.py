"""Streaming file sources that read both existing and newly arriving files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks import storage
from tillworks.session import compute_task_count
from tillworks.sources.schemas import Table
from tillworks.sources.tables import locate

# Set this to give a small source the parallelism it will need as it grows.
TASKS_CONF_KEY = "spark.tillworks.streamTasks"
_SOURCE_BYTES_PER_TASK = 4 * 2**30
_BATCH_BYTES_PER_TASK = 256 * 2**20


@dataclass(frozen=True)
class FileStream:
    """A streaming DataFrame (`rows`) and the number of partitions for its state (`tasks`)."""

    rows: DataFrame
    tasks: int


def _get_task_count(spark: SparkSession, source_bytes: int) -> int:
    return int(
        spark.conf.get(TASKS_CONF_KEY, None)
        or compute_task_count(spark, source_bytes, _SOURCE_BYTES_PER_TASK)
    )


def default_batch_bytes(spark: SparkSession, source_bytes: int) -> int:
    """Return the default micro-batch size in bytes, which scales with cluster and source size."""
    return _BATCH_BYTES_PER_TASK * _get_task_count(spark, source_bytes)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
    glob: str = "",
) -> FileStream:
    """Stream a folder or a single file, oldest files first. `glob` is appended to `path` to filter a folder's files."""
    _, source_bytes = storage.get_disk_usage(spark, path)
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", default_batch_bytes(spark, source_bytes)
        )
    if storage.is_file(spark, path):
        # The file source requires a folder or a glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return FileStream(reader.load(path + glob), _get_task_count(spark, source_bytes))


def stream_table(
    spark: SparkSession, source: str, table: Table, files_per_batch: int | None = None
) -> FileStream:
    """Stream a Parquet table from `source`."""
    return stream_files(
        spark,
        locate(spark, source, table, ["parquet"]),
        "parquet",
        table.ddl,
        files_per_batch,
    )
