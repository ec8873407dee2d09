"""Store documents in compressed shards and count their keys across the corpus.

Some operators need a count for every word or window in the corpus. One Spark row per key would be
several times the size of the text, so keys are shuffled in packed blocks: each shard pre-aggregates its
keys, Spark hash-partitions them into buckets, and each bucket's totals are sent back to the source shards.
This limits skew: even a hot key found in a third of the documents reaches its bucket once per shard. The
bucket count scales with the corpus, so a task holds one shard or one bucket regardless of corpus size.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, shiftrightunsigned

from tillworks.llm.arrays import (
    Texts,
    binary_array,
    changes,
    index_in,
    slices_by_bytes,
    unpack_binary_array,
)
from tillworks.session import compute_task_count
from tillworks.storage import materialize, stored

SHARD_BYTES = 4 << 20
PACKED_WRITE_OPTIONS = {
    # Packed values gain nothing from compression, dictionaries or statistics, which make the Parquet writer copy them.
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    # Writers and readers buffer a whole row group, and a single row can be several megabytes.
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}
_KEYS_PER_BUCKET = 1 << 19

Encoder = Callable[[pa.RecordBatch], pa.RecordBatch]


class ShardKeys(NamedTuple):
    """A shard's 64-bit keys, including duplicates, and the weight each occurrence adds to its key's total.

    `routes` determine the bucket and must be equal for equal keys. If routes are an independent hash,
    keys can only collide within a bucket, so the collision probability does not grow with the corpus.
    """

    keys: np.ndarray
    weights: np.ndarray
    routes: np.ndarray


@dataclass(frozen=True)
class Shards:
    """A table of `shard` ids and packed `rows`, materialized so that shards are stable across task retries."""

    table: DataFrame
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        """Pack whole rows into shards of about `shard_bytes` of `text` each, without a shuffle."""
        return cls._over(materialize(_pack_shards(docs, shard_bytes)))

    @classmethod
    @contextmanager
    def encoded(
        cls, docs: DataFrame, encode: Encoder, shard_bytes: int = SHARD_BYTES
    ) -> Iterator["Shards"]:
        """Yield temporary shards of rows transformed by `encode`, and delete them when the context exits."""
        with stored(
            _pack_shards(docs, shard_bytes, encode), **PACKED_WRITE_OPTIONS
        ) as table:
            yield cls._over(table)

    @classmethod
    def _over(cls, table: DataFrame) -> "Shards":
        return cls(
            table.select("shard", "rows"),
            table.agg(F.sum("text_bytes")).first()[0] or 0,
        )

    def count(
        self, keys_of: Callable[[pa.Table], ShardKeys], bytes_per_key: int, minimum: int
    ) -> DataFrame:
        """Find each shard's keys whose total across all shards is at least `minimum`.

        Returns rows of `shard` and the packed `keys` (uint64), `totals` (int64) and `firsts` (bool,
        true in exactly one of the shards containing a key). `bytes_per_key` is used to size the buckets.
        """
        _, blocks = self._blocks(keys_of, bytes_per_key)
        return blocks.groupBy("bucket").applyInArrow(
            lambda bucket: _aggregate_bucket(bucket, minimum),
            "shard long, keys binary, totals binary, firsts binary",
        )

    def totals(
        self, keys_of: Callable[[pa.Table], ShardKeys], bytes_per_key: int
    ) -> DataFrame:
        """Return one row of `key` and `count` for each key with a positive total across all shards."""
        _, blocks = self._blocks(keys_of, bytes_per_key)
        return blocks.groupBy("bucket").applyInArrow(
            _count_bucket_keys, "key long, count long"
        )

    def combine(
        self,
        side_input: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `side_input` on `shard` and call `func` with each shard's id, rows and side input rows."""

        def process_shard(shard: pa.Table, side_rows: pa.Table) -> pa.Table:
            return func(
                shard["shard"][0].as_py(), _unpack_shard(shard["rows"][0]), side_rows
            )

        return (
            self.table.groupBy("shard")
            .cogroup(side_input.groupBy("shard"))
            .applyInArrow(process_shard, schema)
        )

    def look_up(
        self,
        keys_of: Callable[[pa.Table], ShardKeys],
        bytes_per_key: int,
        entries: DataFrame,
        func: Callable[[pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `func` with each shard's rows and a function mapping its full key array to one row of values per key.

        `entries` has a `key` column, which is also its route, followed by value columns, all of type long.
        Missing keys map to zeros. Lookup results are shuffled back in request order, without their keys.
        The result is materialized, so it outlives the shards and `entries`.
        """
        buckets, blocks = self._blocks(keys_of, bytes_per_key)
        bucketed_entries = entries.withColumn(
            "bucket", shiftrightunsigned("key", 16) % buckets
        )
        cogrouped = (
            blocks.drop("counts")
            .groupBy("bucket")
            .cogroup(bucketed_entries.groupBy("bucket"))
        )
        lookup_results = cogrouped.applyInArrow(
            _lookup_bucket_values, "shard long, bucket long, values binary"
        )

        def process_shard(
            _shard: int, rows: pa.Table, shard_results: pa.Table
        ) -> pa.Table:
            return func(rows, partial(_merge_lookup_results, shard_results, buckets))

        with stored(
            lookup_results, **PACKED_WRITE_OPTIONS | {"compression": "snappy"}
        ) as stored_results:
            return materialize(
                self.combine(stored_results, process_shard, schema),
                **PACKED_WRITE_OPTIONS
            )

    def _blocks(
        self, keys_of: Callable[[pa.Table], ShardKeys], bytes_per_key: int
    ) -> tuple[int, DataFrame]:
        buckets = compute_task_count(
            self.table.sparkSession, self.text_bytes // bytes_per_key, _KEYS_PER_BUCKET
        )
        return buckets, self.table.mapInArrow(
            partial(_partition_keys, keys_of, buckets),
            "bucket long, shard long, keys binary, counts binary",
        )


def _pack_shards(
    docs: DataFrame, shard_bytes: int, encode: Encoder | None = None
) -> DataFrame:
    packed = docs.mapInArrow(
        partial(_pack_batches, shard_bytes, encode), "rows binary, text_bytes long"
    )
    return packed.withColumn("shard", monotonically_increasing_id())


def _pack_batches(
    shard_bytes: int, encode: Encoder | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], shard_bytes):
            rows = encode(batch[row_slice]) if encode else batch[row_slice]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows)
            text_bytes = len(Texts.of(batch["text"][row_slice]).data)
            yield pa.record_batch(
                {"rows": [sink.getvalue().to_pybytes()], "text_bytes": [text_bytes]}
            )


def _unpack_shard(packed_rows: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        packed_rows.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _assign_buckets(routes: np.ndarray, buckets: int) -> np.ndarray:
    """Return each route's bucket id in the smallest dtype that fits, which NumPy sorts fastest."""
    return ((routes >> 16) % buckets).astype(np.min_scalar_type(buckets))


def _partition_keys(
    keys_of: Callable[[pa.Table], ShardKeys],
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each shard's keys and partition them into one block per bucket."""
    for batch in batches:
        for shard_id, packed_rows in zip(batch["shard"].to_pylist(), batch["rows"]):
            keys, weights, routes = keys_of(_unpack_shard(packed_rows))
            order = np.argsort(keys)
            group_starts = np.flatnonzero(changes(keys[order]))
            counts = np.add.reduceat(weights[order], group_starts, dtype=np.int32)
            distinct_indices = order[group_starts]
            bucket_ids = _assign_buckets(routes[distinct_indices], buckets)
            order = np.argsort(bucket_ids, kind="stable")
            offsets = np.append(np.flatnonzero(changes(bucket_ids[order])), len(order))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
                    "shard": np.full(len(offsets) - 1, shard_id),
                    "keys": binary_array(keys[distinct_indices[order]], offsets),
                    "counts": binary_array(counts[order], offsets),
                }
            )


def _aggregate_bucket(blocks: pa.Table, minimum: int) -> pa.Table:
    """Sum a bucket's counts by key and return each block's keys totalling at least `minimum`, omitting empty blocks."""
    packed = Texts.of(blocks["keys"])
    keys = packed.data.view(np.uint64)
    order = np.argsort(keys)
    is_new_key = changes(keys[order])
    sums = np.add.reduceat(
        unpack_binary_array(blocks["counts"], np.int32)[order],
        np.flatnonzero(is_new_key),
        dtype=np.int64,
    )
    totals = np.empty(len(keys), np.int64)
    is_first = np.empty(len(keys), bool)
    totals[order], is_first[order] = sums[np.cumsum(is_new_key) - 1], is_new_key
    frequent_indices = np.flatnonzero(totals >= minimum)
    offsets = np.searchsorted(frequent_indices, packed.offsets // keys.itemsize)
    columns = {"keys": keys, "totals": totals, "firsts": is_first}
    packed_columns = {
        name: binary_array(values[frequent_indices], offsets)
        for name, values in columns.items()
    }
    return pa.table({"shard": blocks["shard"], **packed_columns}).filter(
        np.diff(offsets) > 0
    )


def _count_bucket_keys(blocks: pa.Table) -> pa.Table:
    aggregated = _aggregate_bucket(blocks, minimum=1)
    is_first = unpack_binary_array(aggregated["firsts"], bool)
    keys, totals = (
        unpack_binary_array(aggregated[name], np.int64)[is_first]
        for name in ("keys", "totals")
    )
    return pa.table({"key": keys, "count": totals})


def _lookup_bucket_values(blocks: pa.Table, entries: pa.Table) -> pa.Table:
    """Look up the values in `entries` for the keys of each block in a bucket."""
    packed = Texts.of(blocks["keys"])
    entry_indices = index_in(packed.data.view(np.int64), entries["key"].to_numpy())
    columns = [
        np.append(column.to_numpy(), 0)[entry_indices]
        for column in entries.drop_columns(["key", "bucket"]).columns
    ]
    values = binary_array(
        np.column_stack(columns).ravel(), packed.offsets // 8 * len(columns)
    )
    return blocks.select(["shard", "bucket"]).append_column("values", values)


def _merge_lookup_results(
    answers: pa.Table, buckets: int, keys: np.ndarray
) -> np.ndarray:
    """Align lookup results, requested in bucket and key order, with the shard's full `keys` array."""
    encoded = pa.array(keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    fetched_values = unpack_binary_array(
        answers.sort_by("bucket")["values"], np.int64
    ).reshape(len(distinct_keys), -1)
    values = np.empty_like(fetched_values)
    key_order = np.argsort(distinct_keys)
    values[
        key_order[
            np.argsort(
                _assign_buckets(distinct_keys[key_order], buckets), kind="stable"
            )
        ]
    ] = fetched_values
    return values.take(encoded.indices.to_numpy(), axis=0)
