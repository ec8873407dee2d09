"""Runs a streaming query over all available data, then stops. The next run resumes from the checkpoint."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillworks import storage
from tillworks.session import scoped_settings

# Batch ID for a table's initial data, which precedes the stream's first micro-batch.
BEFORE_FIRST_BATCH = -1

# Unless the session overrides these, keep state on disk rather than on the heap and use changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Without Hadoop's native library, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

BatchHandler = Callable[[DataFrame, int], object]


def process_available_batches(
    stream_df: DataFrame, num_partitions: int, folder: str, handler: BatchHandler
) -> None:
    """Call `handler` with each available micro-batch and its ID, resuming from the checkpoint in `folder`.

    After a restart, the uncommitted batch is replayed with the same ID. If the source has never had any
    files, the handler receives one empty batch so that its tables are created. Handler exceptions are
    re-raised unwrapped.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{folder}/checkpoint"
    started_batch_ids = set(
        storage.list_child_numbers(spark, f"{checkpoint_path}/offsets", "")
    )
    handler_errors = []

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if batch_id in started_batch_ids:
                # Force evaluation: the handler may skip rows it already wrote, but state only updates if they are read.
                batch_df.write.format("noop").mode("append").save()
            handler(batch_df, batch_id)
        except Exception as error:
            handler_errors.append(error)
            raise

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    with scoped_settings(
        spark, _stream_settings(spark, checkpoint_path, num_partitions)
    ):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    except StreamingQueryException as query_error:
        raise (handler_errors[0] if handler_errors else query_error) from None
    finally:
        query.stop()
    if not storage.list_child_numbers(spark, f"{checkpoint_path}/commits", ""):
        handler(spark.createDataFrame([], stream_df.schema), BEFORE_FIRST_BATCH)


def _stream_settings(
    spark: SparkSession, checkpoint_path: str, num_partitions: int
) -> dict[str, str]:
    defaults = _STATE_DEFAULTS | (
        _MOUNTED_CHECKPOINT_DEFAULTS
        if storage.is_mounted(spark, checkpoint_path)
        else {}
    )
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    # State store partitions are never coalesced, so override the session's count, which is meant for batch queries.
    return {**missing_settings, "spark.sql.shuffle.partitions": str(num_partitions)}
