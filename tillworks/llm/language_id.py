"""Identify languages by cross-parsing entropy.

Each text is parsed into the longest phrases that occur in a language's reference text. A closer
language needs fewer phrases. Each phrase costs the logarithm of the reference length, which makes
references of different sizes comparable. See Ziv and Merhav, "A measure of relative entropy
between individual sequences with application to universal classification" (1993).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    row_number,
    when,
    xxhash64,
)

from tillworks.errors import JobError
from tillworks.llm import arrays
from tillworks.llm.arrays import Texts, Words
from tillworks.llm.expressions import doc_id, text_or_empty, with_row_struct
from tillworks.llm.suffix_automaton import PADDING, PhraseCounter, build_transitions
from tillworks.operators.joins import lookup, materialize_join_side

UNDETERMINED = "und"

_PASSAGE_CHARACTERS = 256
_LANE_BYTES = 256
_BATCH_BYTES = 2 << 20
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, bits_per_byte double, described boolean"
)
_BITS_PER_BYTE = 8.0
_HOLDOUT_INTERVAL = 4
_MIN_HOLDOUT_PASSAGES = 8
# Headroom over the holdout cost for clean texts that contain names or a line in another language.
_MARGIN = 1.5
# Extra bits allowed above the threshold, so one rare word does not get a short text dropped.
_SPARE_BITS = 64


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier holding (language, reference length, automaton edges, threshold) tuples sorted by name."""

    references: Broadcast

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        max_passages: int = 512,
        total_passages: int = 8_192,
    ) -> "LanguageIdentifier":
        """Train on the `text` and `lang` columns, skipping rows with a null language or no letters.

        Each language's reference is a hash-based sample of up to `max_passages` distinct 256-character
        passages, so duplicates add no weight. `total_passages` is split evenly across languages to bound
        the data that is collected and broadcast. Each language's bits-per-byte threshold is calibrated
        on a holdout set of a quarter of the sampled documents.
        """
        df = labelled_df.select(col("lang").cast("string"), _valid_text().alias("text"))
        df = df.where(col("lang").isNotNull() & _has_letter()).withColumn(
            "draw", xxhash64("text")
        )
        text_counts = materialize_join_side(
            df.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
        )
        max_passages = min(max_passages, total_passages // max(text_counts.count(), 1))
        if max_passages < 1:
            raise JobError(
                f"The labelled documents name more than {total_passages} languages."
            )
        sampled_docs = lookup(df, text_counts, "lang", "inner").where(
            pmod("draw", "texts") < max_passages
        )
        passage_array = regexp_extract_all(
            "text", lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}"), 0
        )
        passages = sampled_docs.select(
            "lang", "draw", explode(passage_array).alias("text")
        ).where(_has_letter())
        passages = passages.groupBy("lang", "text").agg(F.min("draw").alias("draw"))
        rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("text")))
        sample = passages.withColumn("rank", rank).where(col("rank") <= max_passages)
        schema = "lang string, length long, edges binary, limit double"
        profiles = sorted(
            sample.groupBy("lang")
            .applyInArrow(_build_language_profile, schema)
            .collect()
        )
        references = [
            (row.lang, row.length, np.frombuffer(row.edges, np.int32), row.limit)
            for row in profiles
        ]
        return cls(labelled_df.sparkSession.sparkContext.broadcast(references))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, and that language's `score` and `bits_per_byte` for each input row.

        The full text is parsed, ignoring case, punctuation, numbers and addresses. Phrases also break at
        every 256 bytes so that these chunks can be parsed in parallel. The score is the predicted language's
        normalised likelihood, from 0 to 1. Ties go to the language name that sorts first.

        The result is `und` with score 0 and null `bits_per_byte` if the text is null or has no letters after
        normalisation, or if the model has no languages. Predictions depend only on the text: null ids and
        duplicate rows are allowed, and other columns are ignored. Empty input returns an empty DataFrame.
        """
        return (
            docs.select(doc_id(), self._prediction())
            .select("doc_id", "prediction.*")
            .drop("described")
        )

    def drop_unidentified(
        self, docs: DataFrame, max_bits_per_byte: float = _BITS_PER_BYTE
    ) -> DataFrame:
        """Drop rows that have no letters after normalisation or fit no trained language, preserving all columns.

        A text is dropped if its cost exceeds the learned thresholds. Each 256-byte chunk is compared with its
        best-fitting language, so texts that mix trained languages are kept. Texts above `max_bits_per_byte` are
        also dropped: by default, those whose phrase encoding is larger than their raw bytes. If the model has
        no languages, there is no cost to measure and only texts without letters are dropped.
        """
        scored_df = with_row_struct(docs.where(_has_letter()), self._prediction())
        bits = coalesce("prediction.bits_per_byte", lit(0.0))
        return scored_df.where(
            col("prediction.described") & (bits <= max_bits_per_byte)
        ).select("row.*")

    def _prediction(self) -> Column:
        references = self.references

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (_predict(references.value, texts) for texts in batches)

        return arrow_udf(predict, _PREDICTION_SCHEMA)(
            when(_has_letter(), _valid_text())
        ).alias("prediction")


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalise_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Return lowercase words surrounded by single spaces, dropping addresses and identifiers as language-neutral."""
    raw = Texts.of(column)
    words = Words.of(raw)
    markers = np.flatnonzero(
        (raw.data - np.uint8(ord("0")) < 10) | (raw.data == ord("@"))
    )
    ignored = np.unique(np.searchsorted(words.starts, markers, side="right") - 1)
    indexes = arrays.concat_ranges(
        words.starts[ignored], words.ends[ignored] - words.starts[ignored]
    )
    masked = raw.data.copy()
    masked[indexes[masked[indexes] < 128]] = 32
    data, offsets = Texts.folded(
        Texts(masked, raw.offsets).to_arrow().view(pa.string()), string.ascii_lowercase
    )
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], 32)
    offsets = offsets + 2 * np.arange(len(offsets))
    is_extra_space = (data == 32) & ~arrays.changes(data)
    is_extra_space[offsets[:-1]] = False
    return Texts(
        data[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def _build_language_profile(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("rank")
    length, edges = _build_reference(sample["text"])
    profile = {
        "length": [length],
        "edges": [edges.tobytes()],
        "limit": [_outlier_threshold(sample)],
    }
    return pa.table({"lang": sample["lang"][:1], **profile})


def _build_reference(passages: pa.ChunkedArray) -> tuple[int, np.ndarray]:
    reference = _normalise_texts(passages).data.tobytes()
    return len(reference), build_transitions(reference)


def _outlier_threshold(sample: pa.Table) -> float:
    """Return Tukey's outer fence of holdout bits per byte, with a margin. The fence is robust to some noisy text."""
    doc_indexes = np.unique(sample["draw"].to_numpy(), return_inverse=True)[1]
    is_holdout = doc_indexes % _HOLDOUT_INTERVAL == 1
    if is_holdout.sum() < _MIN_HOLDOUT_PASSAGES:
        return _BITS_PER_BYTE
    train_profile = (
        "",
        *_build_reference(sample["text"].filter(~is_holdout)),
        _BITS_PER_BYTE,
    )
    costs = (
        _predict([train_profile], sample["text"].filter(is_holdout).combine_chunks())
        .field("bits_per_byte")
        .drop_null()
    )
    if len(costs) < _MIN_HOLDOUT_PASSAGES:
        return _BITS_PER_BYTE
    q1, q3 = np.quantile(costs.to_numpy(), [0.25, 0.75])
    return _MARGIN * float(q3 + 3 * (q3 - q1))


def _split_into_lanes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a padded matrix with one lane per column, the normalised text sizes, and a mask of texts with letters."""
    data, offsets = texts = _normalise_texts(column)
    sizes = np.diff(offsets)
    lane_offsets = _lane_offsets(sizes)
    lanes = np.full(lane_offsets[-1] * _LANE_BYTES, PADDING, np.uint8)
    starts = lane_offsets[:-1] * _LANE_BYTES
    lanes[arrays.ranges_to_mask(starts, starts + sizes, len(lanes))] = data
    has_letter = pc.match_substring_regex(
        texts.to_arrow().view(pa.string()), r"\p{L}"
    ).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(lanes.reshape(-1, _LANE_BYTES).T), sizes, has_letter


def _lane_offsets(sizes: np.ndarray) -> np.ndarray:
    return arrays.counts_to_offsets(-(-sizes // _LANE_BYTES))


def _predict(
    references: list[tuple[str, int, np.ndarray, float]], texts: pa.Array
) -> pa.Array:
    lane_batches, *text_stats = zip(
        *(
            _split_into_lanes(texts[part])
            for part in arrays.slices_by_bytes(texts, _BATCH_BYTES)
        )
    )
    sizes, has_letter = map(np.concatenate, text_stats)
    lane_offsets = _lane_offsets(sizes)
    first_lanes = lane_offsets[:-1]
    last_lanes = lane_offsets[1:] - 1
    lane_sizes = np.full(lane_offsets[-1], _LANE_BYTES)
    lane_sizes[last_lanes] = (sizes - 1) % _LANE_BYTES + 1
    bits = np.zeros((max(len(references), 1), len(texts)))
    excess_bits = np.full(len(lane_sizes), np.inf)
    for lang_index, (_, length, edges, threshold) in enumerate(references):
        # Build one dense table at a time so task memory does not grow with the number of languages.
        counter = PhraseCounter(edges.reshape(-1, 3))
        phrase_counts = np.concatenate([counter.count(lanes) for lanes in lane_batches])
        # A phrase encodes a reference position or a literal byte. Skip the last one, truncated by the end of the text.
        phrase_counts[last_lanes] -= 1
        bits[lang_index] = np.add.reduceat(phrase_counts, first_lanes) * np.log2(
            length + 256
        )
        excess_bits = np.minimum(
            excess_bits, phrase_counts * np.log2(length + 256) - threshold * lane_sizes
        )
    best_lang = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    undetermined = ~has_letter | (not references)
    labels = pa.array([*(lang for lang, *_ in references), UNDETERMINED])
    columns = [
        labels.take(np.where(undetermined, len(references), best_lang)),
        np.where(undetermined, 0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
        pa.array(min_bits / sizes, mask=undetermined),
        has_letter
        & (undetermined | (np.add.reduceat(excess_bits, first_lanes) <= _SPARE_BITS)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["lang_pred", "score", "bits_per_byte", "described"]
    )
