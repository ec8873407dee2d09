"""Remove duplicate passages by counting Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm import arrays
from tillworks.llm.arrays import Texts, Words
from tillworks.llm.expressions import doc_id, text_or_empty
from tillworks.llm.shards import SHARD_BYTES, ShardKeys, Shards
from tillworks.storage import materialize

_BYTES_PER_WORD = 6
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, text string"


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove all occurrences of any sequence of `window` words that appears more than once in the corpus.

    Every window is hashed and counted across the corpus, and repeated windows are merged into maximal
    intervals. Words are split on ASCII whitespace and compared without normalization. The false
    positive probability per window is about 1e-13, regardless of corpus size.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the removed `spans` (zero-based word
    indices, end exclusive) and `text`, the remaining words joined by single spaces. Null text has no words,
    and text shorter than `window` keeps all its words. Rows are never matched by id, so ids may be null.
    Windows in duplicate rows count as repeats. Other columns are ignored. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    shards = Shards.of(
        docs.select(doc_id(), text_or_empty().alias("text")), shard_bytes
    )
    repeated = shards.count(
        partial(_compute_window_keys, window), _BYTES_PER_WORD, minimum=2
    )
    return shards.combine(
        materialize(repeated.select("shard", "keys")),
        partial(_remove_windows_from_shard, window),
        _RESULT_SCHEMA,
    )


def _compute_window_keys(window: int, docs: pa.Table) -> ShardKeys:
    texts = Texts.of(docs["text"])
    words = Words.of(texts)
    hashes = arrays.word_hashes(texts, words)
    starts = arrays.window_starts(words.offsets, window)
    keys, routes = (
        arrays.rolling_hashes(hashes, window, base)[starts]
        for base in (arrays.GOLDEN, arrays.MIX_2)
    )
    return ShardKeys(keys, np.ones(len(keys), np.int8), routes)


def _remove_windows_from_shard(
    window: int, _shard: int, docs: pa.Table, repeated: pa.Table
) -> pa.Table:
    texts = Texts.of(docs["text"])
    words = Words.of(texts)
    starts = arrays.window_starts(words.offsets, window)
    keys = arrays.rolling_hashes(arrays.word_hashes(texts, words), window)[starts]
    starts = starts[
        arrays.index_in(keys, arrays.unpack_binary_array(repeated["keys"], np.uint64))
        >= 0
    ]
    removed_mask = arrays.ranges_to_mask(starts, starts + window, len(words.starts))
    retained_indices = np.flatnonzero(~removed_mask)
    retained_offsets = np.searchsorted(retained_indices, words.offsets)
    boundaries = np.append(
        np.column_stack([words.starts, words.ends]).ravel(), len(texts.data)
    )
    words_and_gaps = arrays.binary_array(texts.data, boundaries)
    retained_words = arrays.list_array(
        words_and_gaps.take(2 * retained_indices), retained_offsets
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - retained_offsets),
            "spans": arrays.span_lists(removed_mask, words.offsets),
            "text": pc.binary_join(retained_words, pa.scalar(b" ")).view(pa.string()),
        }
    )
