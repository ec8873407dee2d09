"""The file-backed sale log, with records of (log_partition, log_offset, msg_key, payload).

An externally written log is a Parquet table, `sale_log.parquet`. A log written by this module is
`sale_log.parquet` or `sale_log.json` (JSON Lines with offset, key and value), laid out as

    generation=G/segment=S/log_partition=P/part-*

Each append atomically publishes one segment. A reset starts a new generation, and only
the latest generation is active. A log whose consumed records were archived is a `TieredLog`.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, rtrim, struct, to_json

from tillworks import storage
from tillworks.errors import JobError, SourceError
from tillworks.sources.file_stream import FileStream, stream_files
from tillworks.sources.schemas import SALE_LOG
from tillworks.sources.tables import find, locate

TIERED_LOG = "tiered_log"

_STORED_SCHEMAS = {
    "parquet": "log_offset bigint, msg_key string, payload string, segment int, log_partition int",
    "json": "offset bigint, key string, value string, segment int, log_partition int",
}
_JSON_FIELD_TO_COLUMN = {"offset": "log_offset", "key": "msg_key", "value": "payload"}
# Gzip files are not splittable, so cap the number of records per file.
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}


@dataclass(frozen=True)
class EventLog:
    """One generation of a log. `generation` is None for an externally written log."""

    spark: SparkSession
    root: str
    generation: int | None

    @classmethod
    def open(cls, spark: SparkSession, source: str) -> "EventLog":
        path = find(
            spark,
            source,
            [
                *(f"{SALE_LOG.name}.{extension}" for extension in _STORED_SCHEMAS),
                TIERED_LOG,
            ],
        )
        if path and path.endswith(TIERED_LOG):
            return TieredLog.at(spark, cls._latest(spark, path).path)
        return cls._latest(
            spark, locate(spark, source, SALE_LOG, list(_STORED_SCHEMAS))
        )

    @classmethod
    def written_in(cls, spark: SparkSession, folder: str) -> "EventLog | None":
        """Return the latest log committed by `create` in `folder`, or None if there is none."""
        logs = (
            cls._latest(spark, f"{folder}/{SALE_LOG.name}.{extension}")
            for extension in _STORED_SCHEMAS
        )
        return next((log for log in logs if log.generation is not None), None)

    @classmethod
    def create(
        cls, records: DataFrame, folder: str, file_format: str, gzip: bool = False
    ) -> "EventLog":
        """Create a log from `records`, atomically superseding any earlier generation. `gzip` applies to JSON only."""
        if file_format not in _STORED_SCHEMAS:
            raise JobError(
                f"A log is stored as {' or '.join(_STORED_SCHEMAS)}, not as {file_format}."
            )
        spark = records.sparkSession
        root = f"{folder}/{SALE_LOG.name}.{file_format}"
        for extension in _STORED_SCHEMAS:
            existing = cls._latest(spark, f"{folder}/{SALE_LOG.name}.{extension}")
            is_replaceable = existing.root == root and existing.generation is not None
            if (
                not is_replaceable
                and storage.exists(spark, existing.root)
                and existing.read().inputFiles()
            ):
                raise JobError(
                    f"{existing.root} is a log of another kind; choose another output folder."
                )
        log = cls(
            spark,
            root,
            max(storage.list_child_numbers(spark, root, "generation="), default=-1) + 1,
        )
        with storage.published(spark, log.path) as staging_path:
            log._write(records, f"{staging_path}/segment=0", gzip)
        return log

    @classmethod
    def _latest(cls, spark: SparkSession, root: str) -> "EventLog":
        return cls(
            spark,
            root,
            max(storage.list_child_numbers(spark, root, "generation="), default=None),
        )

    @property
    def path(self) -> str:
        return self.within(self.root)

    @property
    def file_format(self) -> str:
        return self.root.rsplit(".", 1)[1]

    def within(self, folder: str) -> str:
        """Return this generation's path under `folder`, so that state is not reused after a log reset."""
        return (
            folder
            if self.generation is None
            else f"{folder}/generation={self.generation}"
        )

    def append(self, records: DataFrame) -> DataFrame:
        """Atomically append `records` as a new segment and read them back."""
        if self.generation is None:
            raise JobError(
                f"{self.path} was written by another system; append to a copy of it."
            )
        segment = storage.list_child_numbers(self.spark, self.path, "segment=")[-1] + 1
        with storage.published(
            self.spark, f"{self.path}/segment={segment}"
        ) as staging_path:
            self._write(records, staging_path)
        return self._as_records(self._scan().where(col("segment") == segment))

    def read(self) -> DataFrame:
        return self._as_records(self._scan())

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read records from the given log files, specified as URIs in the form returned by `input_file_name`."""
        if not files:
            return self.read().limit(0)
        reader = self.spark.read.format(self.file_format).schema(
            _STORED_SCHEMAS[self.file_format]
        )
        if self._folders_are_columns():
            reader = reader.option("basePath", self.path)
        return self._as_records(
            reader.load(
                [re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", unquote(file)) for file in files]
            )
        )

    def _folders_are_columns(self) -> bool:
        return not storage.is_file(self.spark, self.path)

    def stream(self, files_per_batch: int | None = None) -> FileStream:
        schema = _STORED_SCHEMAS[self.file_format]
        raw_stream = stream_files(
            self.spark, self.path, self.file_format, schema, files_per_batch
        )
        return FileStream(self._as_records(raw_stream.rows), raw_stream.tasks)

    def _scan(self) -> DataFrame:
        return (
            self.spark.read.format(self.file_format)
            .schema(_STORED_SCHEMAS[self.file_format])
            .load(self.path)
        )

    def _as_records(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumnsRenamed(_JSON_FIELD_TO_COLUMN).select(
            *SALE_LOG.columns
        )

    def _write(self, records: DataFrame, path: str, gzip: bool = False) -> None:
        sorted_records = records.select(*SALE_LOG.columns).sortWithinPartitions(
            "log_partition", "log_offset"
        )
        if self.file_format == "parquet":
            sorted_records.write.partitionBy("log_partition").parquet(
                path, compression="zstd"
            )
            return
        # The payload is already JSON, so embed it verbatim without parsing it.
        envelope = to_json(
            struct(col("log_offset").alias("offset"), col("msg_key").alias("key"))
        )
        line = concat(rtrim(envelope, lit("}")), lit(',"value":'), "payload", lit("}"))
        writer = sorted_records.select("log_partition", line).write.partitionBy(
            "log_partition"
        )
        writer.options(**(_GZIP_WRITE_OPTIONS if gzip else {})).text(path)


@dataclass(frozen=True)
class TieredLog(EventLog):
    """A log with archive and live tiers. Reads return the full history across both.

    Each `version=N` folder holds newly archived records in `archive.parquet`, partitioned by `event_month`,
    and a full `live.parquet` snapshot. Versions are committed atomically, so each record is in exactly one tier.
    Records move to different files between versions, so consumers restart from scratch on each version.
    """

    version: int
    file_format = "parquet"

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "TieredLog":
        versions = storage.list_child_numbers(spark, folder, "version=")
        if not versions:
            raise SourceError(f"{folder} holds no complete version of the log.")
        return cls(spark, folder, None, versions[-1])

    @property
    def path(self) -> str:
        return self.root

    def within(self, folder: str) -> str:
        return f"{folder}/version={self.version}"

    def tiers(self) -> dict[str, DataFrame]:
        """Return the records in the `archive` and `live` tiers, including `event_month`."""
        columns = [*SALE_LOG.columns, "event_month"]
        paths = (
            f"{self.root}/version={version}/archive.parquet"
            for version in range(self.version + 1)
        )
        archive_dfs = (
            self.spark.read.schema(f"{SALE_LOG.ddl}, event_month string").parquet(path)
            for path in paths
        )
        live_df = self.spark.read.parquet(f"{self.within(self.root)}/live.parquet")
        return {
            "archive": reduce(DataFrame.union, archive_dfs).select(columns),
            "live": live_df.select(columns),
        }

    def read(self) -> DataFrame:
        return reduce(DataFrame.union, self.tiers().values()).drop("event_month")

    def stream(self, files_per_batch: int | None = None) -> FileStream:
        glob_suffix = (
            f"/{{*/archive.parquet/*,version={self.version}/live.parquet}}/part-*"
        )
        return stream_files(
            self.spark,
            self.root,
            self.file_format,
            SALE_LOG.ddl,
            files_per_batch,
            glob_suffix,
        )

    def _folders_are_columns(self) -> bool:
        return False
