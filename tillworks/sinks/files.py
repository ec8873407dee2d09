"""Writers for job output files. Each output is published atomically once it is complete."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillworks import storage
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import CSV_DIALECT, read_csv


class Outputs:
    """A folder of named outputs, defaulting to a new scratch folder. Writing an existing name overwrites it."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/") if folder else storage.new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def parquet(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by `split_by`, and read it back."""
        path = self._save(
            df.write.format("parquet").partitionBy([split_by] if split_by else []),
            f"{name}.parquet",
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def parquet_split(
        self, name: str, df: DataFrame, split_by: str, value: str
    ) -> DataFrame:
        """Overwrite the partition for `value` with `df` and return the full table."""
        self._save(
            df.drop(split_by).write.format("parquet"),
            f"{name}.parquet/{split_by}={value}",
        )
        return self.spark.read.schema(df.schema).parquet(self.path(f"{name}.parquet"))

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV that round-trips exactly, preserving float precision, whitespace, and null vs. empty string."""
        path = self._save(df.write.format("csv").options(**CSV_DIALECT), f"{name}.csv")
        return read_csv(self.spark, path, df.schema)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as JSON Lines and read it back."""
        path = self._save(
            df.write.format("json").option("ignoreNullFields", "false"), f"{name}.json"
        )
        return self.spark.read.schema(df.schema).json(path)

    def _save(self, writer: DataFrameWriter, name: str) -> str:
        with storage.published(
            self.spark, self.path(name), replace=True
        ) as staging_path:
            writer.save(staging_path)
        return self.path(name)


class VersionedTables:
    """Parquet tables that are committed together. Each `version=N` folder holds data for all of them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def numbers(self) -> list[int]:
        return storage.list_child_numbers(self.spark, self.folder, "version=")

    @contextmanager
    def commit(self) -> Iterator[Outputs]:
        """Atomically commit the block's writes as the next version. Nothing is committed if the block fails."""
        next_version = max(self.numbers(), default=-1) + 1
        with storage.published(
            self.spark, f"{self.folder}/version={next_version}"
        ) as staging_path:
            yield Outputs(self.spark, staging_path)

    def add(self, **tables: DataFrame) -> None:
        """Commit a new version of the named tables."""
        with self.commit() as output:
            run_concurrently(
                self.spark,
                *(partial(output.parquet, name, df) for name, df in tables.items()),
            )

    def latest(self, name: str) -> DataFrame:
        """Read the latest version of a snapshot table."""
        return self._read(name, self.numbers()[-1:])

    def accumulated(self, name: str) -> DataFrame:
        """Read all versions of an append-only table."""
        return self._read(name, self.numbers())

    def _read(self, name: str, versions: list[int]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/version={version}/{name}.parquet" for version in versions)
        )
