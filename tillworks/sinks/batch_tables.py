"""Tables that are written one micro-batch at a time.

After a restart, Spark replays a micro-batch with the same batch id. Each batch is written once and
committed atomically, so replays are idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, pmod, xxhash64, year
from pyspark.sql.types import StructType

from tillworks import storage
from tillworks.operators.dedupe import last_per_key, sum_per_key
from tillworks.operators.joins import semi_join, anti_join
from tillworks.sources.csv_files import CSV_DIALECT, read_csv

COMPACT_EVERY = 8
# Partition count for a new hash-partitioned table. It is fixed once the table is created.
PARTS_SETTING = "spark.tillworks.tableParts"
_DEFAULT_PARTS = "8"


class BatchFolders:
    """An append-only Parquet table with one `batch=N` folder per micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batch_ids(
        self, after: int | None = None, before: int | None = None
    ) -> list[int]:
        stored_ids = storage.list_child_numbers(self.spark, self.path, "batch=")
        return [
            n
            for n in stored_ids
            if (after is None or n > after) and (before is None or n < before)
        ]

    def last_batch_id(self, before: int | None = None) -> int | None:
        return max(self.batch_ids(before=before), default=None)

    def holds(self, batch_id: int) -> bool:
        return storage.exists(self.spark, self._folder(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it already exists, and return the stored rows."""
        self.schema = df.schema
        if not self.holds(batch_id):
            with storage.published(self.spark, self._folder(batch_id)) as staging_path:
                self._save(df, staging_path)
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        return self._load([self._folder(batch_id)])

    def latest(self, before: int | None = None) -> DataFrame | None:
        batch_id = self.last_batch_id(before)
        return None if batch_id is None else self.batch(batch_id)

    def read(
        self, after: int | None = None, before: int | None = None
    ) -> DataFrame | None:
        """Read all batches between the exclusive bounds, or return None if there are none."""
        batch_ids = self.batch_ids(after, before)
        return self._load([self._folder(n) for n in batch_ids]) if batch_ids else None

    def hand_over(self, batch_id: int, target: "BatchFolders") -> None:
        """Move a batch to the `target` table without rewriting it."""
        storage.move(self.spark, self._folder(batch_id), target._folder(batch_id))

    def discard(self, before: int) -> None:
        """Delete superseded batches, but only those written by the current run."""
        for batch_id in self.batch_ids(before=before):
            storage.discard(self.spark, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, compression="zstd")

    def _load(self, folders: list[str]) -> DataFrame:
        return self.spark.read.load(folders, "parquet", self.schema)


class CsvBatchFolders(BatchFolders):
    """A `BatchFolders` variant that stores batches as CSV."""

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.options(**CSV_DIALECT).csv(path)

    def _load(self, folders: list[str]) -> DataFrame:
        return read_csv(self.spark, folders, self.schema)


def month_part(day: Column) -> Column:
    """Return the monthly partition value (yyyyMM) for a date."""
    return year(day) * 100 + month(day)


class PartitionedStateTable(ABC):
    """A plain Parquet table with one row per key, partitioned into `part=N` folders.

    The partition is derived from the keys, using the `part` expression or, by default, a hash of the first
    key. A micro-batch writes only its own changes, to the hidden `_changes` folder. Changes are compacted
    every `COMPACT_EVERY` batches and at the end of a run: the affected partitions are written atomically
    to `_folds` and then swapped into place. Other partitions are neither read nor written, and an
    interrupted swap is completed the next time the table is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        part: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._given_part = part
        self._changes = BatchFolders(spark, f"{path}/_changes")
        self._schema: StructType | None = None

    def next_batch_id(self) -> int:
        """Return the next batch id, for non-streaming writers that have no ids of their own."""
        return max(self._folds() + self._changes.batch_ids(), default=-1) + 1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the current state, or the state prior to batch `before`, which must be the latest batch.

        Returns None if no batch had been applied by then. `matching` filters rows by a subset of the key
        columns, including those that determine the partition. Only the matching partitions are read.
        """
        compaction_ids = self._folds()
        if not compaction_ids or (before is not None and compaction_ids[0] >= before):
            return None
        self._swap_in(compaction_ids[-1])

        def filter_matching(rows: DataFrame) -> DataFrame:
            return (
                rows
                if matching is None
                else semi_join(rows, matching, matching.columns, nulls_match=True)
            )

        stored = filter_matching(
            self._stored(None if matching is None else self._parts_of(matching))
        )
        changes = self._changes.read(compaction_ids[-1], before)
        return (
            stored if changes is None else self._merge(stored, filter_matching(changes))
        )

    def compact(self) -> DataFrame:
        """Compact all pending changes so that any Parquet reader sees the current rows, and return the table."""
        self._fold()
        return self.read()

    @abstractmethod
    def _merge(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the `stored` rows with `changes` applied."""

    def _is_first(self, batch_id: int) -> bool:
        return min(self._folds(), default=batch_id) >= batch_id

    def _create(self, rows: DataFrame, batch_id: int) -> DataFrame:
        self._schema = rows.schema
        if not self._folds():
            with storage.published(self.spark, self.path) as staging_path:
                self._write(rows, staging_path)
                for marker in (f"batch={batch_id}", f"parts={self._hash_parts}"):
                    storage.make_folder(self.spark, f"{staging_path}/_folds/{marker}")
        return self._stored()

    def _record(self, changes: DataFrame, batch_id: int) -> DataFrame:
        if batch_id <= self._folds()[-1]:
            return changes
        stored_changes = self._changes.write(changes, batch_id)
        if batch_id % COMPACT_EVERY == 0:
            # Exclude this batch from compaction, because a replay must see the state that preceded it.
            self._fold(before=batch_id)
        return stored_changes

    def _folds(self) -> list[int]:
        """Return the batch ids of the initial write and each compaction, in ascending order."""
        return storage.list_child_numbers(self.spark, f"{self.path}/_folds", "batch=")

    def _fold(self, before: int | None = None) -> None:
        last_compaction_id = self._folds()[-1]
        self._swap_in(last_compaction_id)
        if pending_ids := self._changes.batch_ids(last_compaction_id, before):
            changes = self._changes.read(last_compaction_id, before)
            partitions = self._parts_of(changes)
            with storage.published(
                self.spark, f"{self.path}/_folds/batch={pending_ids[-1]}"
            ) as staging_path:
                storage.make_folder(self.spark, staging_path)
                if partitions:
                    self._write(
                        self._merge(self._stored(partitions), changes),
                        staging_path,
                        partitions,
                    )
            self._swap_in(pending_ids[-1])
            self._changes.discard(before=pending_ids[-1] + 1)

    def _swap_in(self, batch_id: int) -> None:
        compaction_path = f"{self.path}/_folds/batch={batch_id}"
        for part in storage.list_child_numbers(self.spark, compaction_path, "part="):
            current = f"{self.path}/part={part}"
            superseded = f"{self.path}/_superseded/batch={batch_id}/part={part}"
            if storage.exists(self.spark, current):
                storage.move(self.spark, current, superseded)
            storage.move(self.spark, f"{compaction_path}/part={part}", current)
            storage.discard(self.spark, superseded)

    def _write(
        self, rows: DataFrame, folder: str, partitions: Sequence[int] = (0,)
    ) -> None:
        """Write `rows` by partition. Even with no rows, store the schema and create each folder in `partitions`."""
        rows.withColumn("part", self._part()).hint("rebalance", "part").write.parquet(
            folder, "append", "part"
        )
        written_partitions = storage.list_child_numbers(self.spark, folder, "part=")
        if not written_partitions:
            rows.limit(0).write.parquet(f"{folder}/part={partitions[0]}")
        for part in set(partitions) - set(written_partitions):
            storage.make_folder(self.spark, f"{folder}/part={part}")

    def _stored(self, partitions: Sequence[int] | None = None) -> DataFrame:
        df = self.spark.read.load(self.path, "parquet", self._schema)
        return (
            df if partitions is None else df.where(col("part").isin(partitions))
        ).drop("part")

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return [part for (part,) in rows.select(self._part()).distinct().collect()]

    def _part(self) -> Column:
        if self._given_part is None:
            return pmod(xxhash64(self.keys[0]), lit(self._hash_parts))
        return self._given_part

    @cached_property
    def _hash_parts(self) -> int:
        stored_counts = storage.list_child_numbers(
            self.spark, f"{self.path}/_folds", "parts="
        )
        return (
            stored_counts[0]
            if stored_counts
            else int(self.spark.conf.get(PARTS_SETTING, _DEFAULT_PARTS))
        )


class RunningTotalsTable(PartitionedStateTable):
    """Running totals per key. A key is removed when its `event_count` returns to 0."""

    def add(self, increments: DataFrame, batch_id: int) -> DataFrame:
        """Apply increments (one row per key, possibly negative) and return the stored increments."""
        return (
            self._create(increments, batch_id)
            if self._is_first(batch_id)
            else self._record(increments, batch_id)
        )

    def _merge(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        return sum_per_key(stored.unionByName(changes), self.keys).where(
            "event_count != 0"
        )


class UpsertTable(PartitionedStateTable):
    """A state table that keeps the latest row per key."""

    def upsert(
        self, rows: DataFrame, batch_id: int, delete: DataFrame | None = None
    ) -> DataFrame:
        """Delete the keys in `delete`, then upsert `rows` (one per key) and return them as stored."""
        if self._is_first(batch_id):
            return self._create(rows, batch_id)
        changes = rows.withColumn("_present", lit(True))
        if delete is not None:
            tombstones = delete.select(*self.keys, lit(False).alias("_present"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        stored_changes = self._record(
            changes.withColumn("_batch", lit(batch_id).cast("long")), batch_id
        )
        return stored_changes.where("_present").select(*rows.columns)

    def _merge(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        latest_changes = last_per_key(changes, self.keys, ["_batch", "_present"])
        unchanged_rows = anti_join(stored, changes, self.keys, nulls_match=True)
        return unchanged_rows.unionByName(
            latest_changes.where("_present").select(*stored.columns)
        )
