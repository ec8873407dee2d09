"""Score documents with a hashed maximum-entropy language model that is trained on the corpus itself.

Word probabilities come from a hierarchical softmax conditioned on the preceding words (see `maxent`).
Each word's path starts with a symbol. Frequent words have their own symbol, while the rest share one
by suffix and continue through the `word_tree` to their own leaf.
The vocabulary stays distributed regardless of its size. Only the weights and a histogram of word
counts are collected and broadcast. Gradients are aggregated on the executors and fetched in chunks
to update weights that are memory-mapped to a temporary file.
"""

import json
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    from_json,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from tillworks.llm import arrays
from tillworks.llm.arrays import Texts, Words
from tillworks.llm.expressions import doc_id, text_or_empty
from tillworks.llm.maxent import (
    SYMBOLS,
    WIDTH,
    MaxEnt,
    FeatureCounts,
    align_to_cache_lines,
)
from tillworks.llm.shards import PACKED_WRITE_OPTIONS, SHARD_BYTES, ShardKeys, Shards
from tillworks.llm.sharing import broadcast_model
from tillworks.llm.word_tree import WordTree
from tillworks.session import compute_task_count
from tillworks.storage import stored

_SUFFIX_SYMBOLS = 256
_FREQUENT_WORD_SYMBOLS = SYMBOLS - _SUFFIX_SYMBOLS
_END_OF_TEXT = 0
_BYTES_PER_DISTINCT_WORD = 30
_CACHED_TEXT_BYTES = 128 << 10
_WEIGHTS_PER_TOKEN = 4
_MIN_HASH_BITS = 16
_TOKENS_PER_TASK = 1_500_000
# Larger batches amortise each tree traversal over more tokens. Training has less memory available per batch.
_COUNT_BATCH_TOKENS = 250_000
_SCORE_BATCH_TOKENS = 450_000
_TALLIES_PER_TASK = 32
_ROWS_PER_BLOCK = 1 << 10
_ROWS_PER_FETCH = 1 << 17
_TEXT_STATS_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, base_score double"
)
_FEATURE_COUNTS_SCHEMA = "task long, block long, observed binary, expected binary"
_FEATURE_COUNTS_FILE_OPTIONS = PACKED_WRITE_OPTIONS | {
    "parquet.column.statistics.enabled#block": "true"
}


@dataclass(frozen=True)
class _Vocabulary:
    """Keys of the `frequent` words, the word tree, and the counts of total `tokens` and `distinct` words."""

    frequent: np.ndarray
    tree: WordTree
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    training: Column,
    steps: int = 6,
    hash_bits: int | None = None,
    shard_bytes: int = SHARD_BYTES,
    weight_bytes: int = 64 << 20,
) -> DataFrame:
    """Train on the rows where `training` is true, then compute the log10 probability of every row.

    Text is split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. Training
    runs one epoch of `steps` gradient updates on 2^`hash_bits` weight rows. Each update aggregates its
    mini-batch gradient across the cluster, so partitioning only affects rounding. By default, the weight
    table grows with the training token count up to `weight_bytes`, and each task needs 2.5 times that
    memory. Beyond that limit, more n-grams hash to each weight.

    Returns one row per input row: `doc_id`, `training` (null counts as false), `n_tokens`, `n_known`
    (tokens seen in training), `train_tokens`, `base_score` (an add-one smoothed unigram baseline) and the
    model's `score`. Null text is treated as empty and has only the end-of-text token. Rows are never
    joined by id, so ids may be null and duplicate rows each count. Without training rows, all words are
    out of vocabulary. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    df = docs.select(
        doc_id(),
        text_or_empty().alias("text"),
        coalesce(training, lit(False)).alias("training"),
    )
    step = when(col("training"), pmod(xxhash64("text"), lit(max(steps, 1)))).otherwise(
        -1
    )
    with (
        Shards.encoded(
            df.withColumn("step", step), _tokenize_shard, shard_bytes
        ) as shards,
        stored(shards.totals(_training_keys, _BYTES_PER_DISTINCT_WORD)) as word_counts,
    ):
        vocabulary, entries = _build_vocabulary(word_counts)
        vocab_bc = broadcast_model(docs.sparkSession, vocabulary)
        schema = f"step long, texts array<struct<{_TEXT_STATS_SCHEMA}>>, numbers binary"
        encoded_df = shards.look_up(
            _training_keys,
            _BYTES_PER_DISTINCT_WORD,
            entries,
            partial(_encode_tokens, vocab_bc),
            schema,
        )
    if hash_bits is None:
        hash_bits = _choose_hash_bits(vocabulary.tokens, weight_bytes)
    initial_model = MaxEnt.unigram(vocabulary.tree.symbol_masses(), hash_bits)
    model = _train_model(initial_model, vocab_bc, encoded_df, vocabulary.tokens, steps)
    weights = _broadcast_weights(docs.sparkSession, model)
    scores = encoded_df.mapInArrow(
        partial(_score, vocab_bc, model.priors, weights),
        f"{_TEXT_STATS_SCHEMA}, score double",
    )
    return scores.withColumn("train_tokens", lit(vocabulary.tokens).cast("long"))


def _choose_hash_bits(n_tokens: int, weight_bytes: int) -> int:
    target_bits = max(
        (_WEIGHTS_PER_TOKEN * n_tokens // WIDTH).bit_length(), _MIN_HASH_BITS
    )
    return min(
        target_bits, (weight_bytes // (WIDTH * np.float32().nbytes)).bit_length() - 1
    )


def _build_vocabulary(word_counts: DataFrame) -> tuple[_Vocabulary, DataFrame]:
    """Return the vocabulary and a DataFrame of each word's `key` and `rank` (its id in the tree plus one)."""
    top_words = (
        word_counts.orderBy(desc("count"), "key")
        .limit(_FREQUENT_WORD_SYMBOLS)
        .collect()
    )
    frequent_keys = np.array([row.key for row in top_words], np.int64).view(np.uint64)
    word_counts = word_counts.withColumn("symbol", _symbol_column(top_words))
    histogram = (
        word_counts.groupBy("symbol", "count").agg(count("*").alias("size")).toArrow()
    )
    symbols, counts, sizes = (column.to_numpy() for column in histogram.columns)
    # Add one zero-count entry per suffix for out-of-vocabulary words.
    unseen = (
        np.arange(_FREQUENT_WORD_SYMBOLS, SYMBOLS),
        np.zeros(_SUFFIX_SYMBOLS, np.int64),
        np.ones(_SUFFIX_SYMBOLS, np.int64),
    )
    tree = WordTree.of(*map(np.append, (symbols, counts, sizes), unseen))
    group_starts = pa.table(
        {"symbol": tree.symbols, "count": tree.counts, "start": tree.starts[:-1]}
    )
    entries = _rank_words(
        word_counts, word_counts.sparkSession.createDataFrame(group_starts)
    )
    return (
        _Vocabulary(frequent_keys, tree, int(counts @ sizes), int(sizes.sum())),
        entries,
    )


def _rank_words(word_counts: DataFrame, group_starts: DataFrame) -> DataFrame:
    """Rank words by key within each (symbol, count) group, bucketing keys to avoid skew from words seen only once."""
    bucketed_df = word_counts.withColumn("slice", shiftright("key", 58))
    group_cols = ["symbol", "count", "slice"]
    bucket_offset = F.sum("size").over(
        Window.partitionBy("symbol", "count").orderBy("slice")
    ) - col("size")
    buckets = (
        bucketed_df.groupBy(group_cols)
        .agg(count("*").alias("size"))
        .withColumn("earlier", bucket_offset)
    )
    rank = (
        col("start")
        + col("earlier")
        + row_number().over(Window.partitionBy(group_cols).orderBy("key"))
    )
    buckets = buckets.join(group_starts, ["symbol", "count"]).hint("shuffle_hash")
    return bucketed_df.join(buckets, group_cols).select("key", rank.alias("rank"))


def _train_model(
    initial_model: MaxEnt,
    vocabulary: Broadcast,
    encoded_df: DataFrame,
    n_tokens: int,
    steps: int,
) -> MaxEnt:
    spark = encoded_df.sparkSession
    shape = initial_model.weights.shape
    model = MaxEnt(initial_model.priors, _zeros_on_disk(shape))
    curvature = _zeros_on_disk(shape)
    for step in range(steps):
        weights = _broadcast_weights(spark, model)
        # Each task emits a full count table, so beyond one task per core, size tasks at one token per weight.
        n_tasks = min(
            n_tokens // steps // _TOKENS_PER_TASK or 1,
            compute_task_count(spark, n_tokens // steps, model.weights.size),
        )
        batch_df = encoded_df.where(col("step") == step).repartition(n_tasks)
        counts_df = batch_df.mapInArrow(
            partial(_compute_feature_counts, vocabulary, model.priors, weights),
            _FEATURE_COUNTS_SCHEMA,
        )
        while n_tasks > 1:
            n_tasks = -(-n_tasks // _TALLIES_PER_TASK)
            groups = counts_df.withColumn("task", col("task") % n_tasks).groupBy(
                "task", "block"
            )
            counts_df = groups.applyInArrow(_sum_feature_counts, _FEATURE_COUNTS_SCHEMA)
        with stored(counts_df, **_FEATURE_COUNTS_FILE_OPTIONS) as gradient:
            weights.destroy()
            _update(model, curvature, gradient)
    return model


def _zeros_on_disk(shape: tuple[int, ...]) -> np.ndarray:
    """Return a zeroed float array memory-mapped to an anonymous temporary file that is freed with the array."""
    with tempfile.TemporaryFile() as file:
        return np.asarray(np.memmap(file, np.float32, "w+", shape=shape))


def _broadcast_weights(spark: SparkSession, model: MaxEnt) -> Broadcast:
    """Broadcast the weights in a plain list, so they are written to the broadcast file without an in-memory copy."""
    return spark.sparkContext.broadcast([model.weights])


def _model_from_broadcast(priors: np.ndarray, weights: Broadcast) -> MaxEnt:
    """Rebuild the model in a task. Aligned weights replace the broadcast value, so each worker keeps one copy."""
    # A reused worker retains memory that Arrow freed in earlier steps. Release it to make room for the weights.
    pa.default_memory_pool().release_unused()
    weights.value[0] = align_to_cache_lines(weights.value[0])
    return MaxEnt(priors, weights.value[0])


def _update(model: MaxEnt, curvature: np.ndarray, tallies: DataFrame) -> None:
    """Apply a gradient step in place, collecting the stored feature counts a few blocks at a time."""
    for start_row in range(0, len(model.weights), _ROWS_PER_FETCH):
        for _, block, *packed in tallies.where(
            col("block").between(start_row, start_row + _ROWS_PER_FETCH - 1)
        ).collect():
            rows = slice(block, block + _ROWS_PER_BLOCK)
            counts = np.array(_decode_counts(*packed), np.float32).reshape(2, -1, WIDTH)
            block_model, curvature[rows] = MaxEnt(
                model.priors, model.weights[rows]
            ).updated(counts, curvature[rows])
            model.weights[rows] = block_model.weights


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Encode integers as a header (count and byte width) followed by zstd-compressed byte planes."""
    width = int(numbers.max()).bit_length() // 8 + 1
    planes = np.concatenate(
        [
            (numbers.ravel() >> 8 * byte_index).astype(np.uint8)
            for byte_index in range(width)
        ]
    )
    return (
        numbers.size.to_bytes(4)
        + bytes([width])
        + pa.compress(planes, "zstd", asbytes=True)
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:4])
    width = packed[4]
    planes = np.frombuffer(
        pa.decompress(packed[5:], size * width, "zstd", asbytes=True), np.uint8
    ).reshape(width, -1)
    numbers = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        numbers <<= 8
        numbers |= plane
    return numbers


def _hash_tokens(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hash keys and per-text offsets. The low byte of each key is a hash of the word's suffix."""
    texts = Texts.of(pc.ascii_lower(column))
    words = Words.of(texts)
    suffix_hashes = (
        31 * texts.data[np.maximum(words.ends - 2, words.starts)]
        + texts.data[words.ends - 1]
    )
    keys = (arrays.word_hashes(texts, words) << 8) | suffix_hashes
    return np.insert(keys, words.offsets[1:], _END_OF_TEXT), words.offsets + np.arange(
        len(words.offsets)
    )


def _tokenize_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Replace `text` with a `tokens` column, dictionary-encoded over the shard's distinct keys."""
    keys, starts = zip(
        *(
            _hash_tokens(docs["text"][part])
            for part in arrays.slices_by_bytes(docs["text"], _CACHED_TEXT_BYTES)
        )
    )
    offsets = arrays.counts_to_offsets(
        np.concatenate([np.diff(part) for part in starts])
    )
    tokens = arrays.list_array(
        pa.array(np.concatenate(keys)).dictionary_encode(), offsets
    )
    return docs.drop_columns("text").append_column("tokens", tokens)


def _unpack_tokens(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tokenized shard's distinct keys, each token's dictionary index, and the per-text offsets."""
    (tokens,) = docs["tokens"].chunks
    return (
        tokens.values.dictionary.to_numpy(),
        tokens.values.indices.to_numpy(),
        np.array(tokens.offsets, np.int64),
    )


def _training_keys(docs: pa.Table) -> ShardKeys:
    keys, indexes, offsets = _unpack_tokens(docs)
    is_training = np.repeat(docs["training"].to_numpy(), np.diff(offsets))
    return ShardKeys(keys, np.bincount(indexes[is_training], minlength=len(keys)), keys)


def _symbols(frequent_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    ranks = arrays.index_in(keys, frequent_keys)
    return np.where(
        ranks >= 0,
        ranks,
        _FREQUENT_WORD_SYMBOLS + (keys % _SUFFIX_SYMBOLS).view(np.int64),
    )


def _symbol_column(top_words: list[Row]) -> Column:
    """Build the Column equivalent of `_symbols`, skipping the lookup for words rarer than all of `top_words`."""
    keys = from_json(lit(json.dumps([row.key for row in top_words])), "array<long>")
    min_count = min((row["count"] for row in top_words), default=0)
    position = when(col("count") >= min_count, array_position(keys, col("key")))
    return when(position > 0, position - 1).otherwise(
        _FREQUENT_WORD_SYMBOLS + pmod("key", lit(_SUFFIX_SYMBOLS))
    )


def _encode_tokens(
    shared: Broadcast, docs: pa.Table, entries_of: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Return one row per step with its per-text statistics, unigram scores and compressed word ids."""
    vocabulary, tree = shared.value, shared.value.tree
    keys, indexes, offsets = _unpack_tokens(docs)
    word_ids = entries_of(keys)[:, 0] - 1
    unknown = np.flatnonzero(word_ids < 0)
    word_ids[unknown] = tree.first_numbers(
        _symbols(vocabulary.frequent, keys[unknown]), np.zeros_like(unknown)
    )
    counts = tree.counts_of(word_ids)
    unigram_log_probs = np.log10(counts + 1) - np.log10(
        vocabulary.tokens + vocabulary.distinct + 1
    )
    text_stats = pa.table(
        {
            "doc_id": docs["doc_id"],
            "training": docs["training"],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(np.sign(counts).take(indexes), offsets[:-1]),
            "base_score": np.add.reduceat(
                unigram_log_probs.take(indexes), offsets[:-1]
            ),
        }
    )
    text_steps = docs["step"].to_numpy()
    steps, sizes = np.unique(text_steps, return_counts=True)
    order = np.argsort(text_steps, kind="stable")
    step_offsets = arrays.counts_to_offsets(sizes)
    sorted_stats = text_stats.take(order).to_struct_array().combine_chunks()
    tokens = arrays.binary_array(indexes, offsets).take(order)
    packed = [
        _compress_ints(
            word_ids.take(arrays.unpack_binary_array(tokens[a:b], indexes.dtype))
        )
        for a, b in pairwise(step_offsets)
    ]
    return pa.table(
        {
            "step": steps,
            "texts": arrays.list_array(sorted_stats, step_offsets),
            "numbers": packed,
        }
    )


def _rebatch_by_tokens(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Buffer encoded rows until they reach `target_tokens`, yielding text statistics, word ids and per-text offsets."""
    buffer, n_tokens = [], 0
    for batch in batches:
        for text_stats, packed in zip(batch["texts"], batch["numbers"]):
            buffer.append((text_stats.values, packed.as_py()))
            n_tokens += pc.sum(text_stats.values.field("n_tokens")).as_py()
            if n_tokens >= target_tokens:
                yield _joined(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield _joined(buffer)


def _joined(
    rows: list[tuple[pa.StructArray, bytes]],
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    text_stats = pa.RecordBatch.from_struct_array(
        pa.concat_arrays([stats for stats, _ in rows])
    )
    word_ids = np.concatenate([_decompress_ints(packed) for _, packed in rows])
    return (
        text_stats,
        word_ids,
        arrays.counts_to_offsets(text_stats["n_tokens"].to_numpy()),
    )


def _compute_feature_counts(
    vocabulary: Broadcast,
    priors: np.ndarray,
    weights: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    model = _model_from_broadcast(priors, weights)
    counts = FeatureCounts(len(model.weights))
    task = TaskContext.get().partitionId()
    for _, word_ids, offsets in _rebatch_by_tokens(batches, _COUNT_BATCH_TOKENS):
        symbols, word_paths = vocabulary.value.tree.paths(word_ids)
        model.tally(symbols, offsets, word_paths, counts)
        del symbols, word_paths
    for block_index, block in enumerate(counts.blocks(_ROWS_PER_BLOCK)):
        yield _encode_counts_row(task, block_index * _ROWS_PER_BLOCK, *block)


def _encode_counts_row(
    task: int, block: int, observed: np.ndarray, expected: np.ndarray
) -> pa.RecordBatch:
    counts = {"observed": [_compress_ints(observed)], "expected": [expected.tobytes()]}
    return pa.record_batch({"task": [task], "block": [block], **counts})


def _decode_counts(observed: bytes, expected: bytes) -> tuple[np.ndarray, np.ndarray]:
    return _decompress_ints(observed), np.frombuffer(expected, np.float32)


def _sum_feature_counts(blocks: pa.Table) -> pa.Table:
    tasks, block_starts, *packed = blocks.to_pydict().values()
    observed, expected = zip(*map(_decode_counts, *packed))
    return pa.Table.from_batches(
        [_encode_counts_row(tasks[0], block_starts[0], sum(observed), sum(expected))]
    )


def _score(
    vocabulary: Broadcast,
    priors: np.ndarray,
    weights: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    model = _model_from_broadcast(priors, weights)
    for text_stats, word_ids, offsets in _rebatch_by_tokens(
        batches, _SCORE_BATCH_TOKENS
    ):
        symbols, word_paths = vocabulary.value.tree.paths(word_ids)
        log_probs = model.log_probabilities(symbols, offsets, word_paths) / np.log(10)
        del symbols, word_paths
        yield text_stats.append_column(
            "score", pa.array(np.add.reduceat(log_probs, offsets[:-1]))
        )
