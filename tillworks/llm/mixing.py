"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from tillworks.llm.expressions import (
    doc_id,
    let,
    literal_dataframe,
    text_or_empty,
    with_row_struct,
)
from tillworks.operators.joins import lookup, materialize_join_side

# Beyond this many standard deviations, the Poisson tail probability is below the resolution of a 53-bit uniform draw.
_TAIL_DEVIATIONS = 10
_UNIFORM_BITS = 53


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    total: float | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Compute each `source`'s `size`, target `weight` (normalised to sum to 1) and required repetition `rate`.

    A source's size is its document count, or the sum of `size` (e.g. a token count) if given. Weights
    default to size raised to `exponent`; if `weights` is given, any source it omits gets 0. `total` is
    the expected size of the mix and defaults to the input size. Null is treated as a regular source.
    Missing or empty sources are excluded, and their weight is redistributed among the rest.
    """
    if weights is not None and not all(
        0 <= weight < float("inf") for weight in weights.values()
    ):
        raise ValueError("Weights are finite and not negative.")
    source_size = F.sum(lit(1) if size is None else size).cast("double")
    sizes_df = materialize_join_side(
        docs.groupBy(_source()).agg(source_size.alias("size")).where("size > 0")
    )
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", lit(exponent)))
    else:
        rows = (
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
            if weight
        )
        explicit_weights_df = literal_dataframe(
            docs.sparkSession, rows, "source string, weight double"
        )
        weighted_df = lookup(
            sizes_df, explicit_weights_df, "source", "inner", nulls_match=True
        )
    weight = col("weight") / weighted_df.agg(F.sum("weight")).scalar()
    target_size = (
        sizes_df.agg(F.sum("size")).scalar() if total is None else lit(float(total))
    )
    return weighted_df.withColumn("weight", weight).withColumn(
        "rate", col("weight") * target_size / col("size")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson count whose mean is its source's `rate`, then shuffle the result.

    The count is the inverse Poisson CDF evaluated at a hash of `seed`, id and text, so it is deterministic
    across partitionings and retries. Returns the input columns plus `copy` (0-based) and `shuffle_key`,
    sorted by that key; these two replace any input columns with the same names. Sources without a
    positive rate are dropped. Null ids and texts are hashed like any other value, duplicate rows each
    get the same count, and empty input produces empty output.
    """
    doc_hash = xxhash64(lit(seed), doc_id(), text_or_empty()).alias("identity")
    # Spark broadcasts the CDFs if their materialised size allows, and otherwise splits skewed join partitions.
    joined_df = lookup(
        with_row_struct(docs, _source(), doc_hash),
        materialize_join_side(_poisson_cdfs(rates)),
        "source",
        "inner",
        True,
    )
    uniform = shiftrightunsigned("identity", 64 - _UNIFORM_BITS) / float(
        1 << _UNIFORM_BITS
    )
    copy_count = col("least") + let(
        uniform, lambda draw: F.size(F.filter("cumulative", lambda prob: prob <= draw))
    )
    copy_indices = let(copy_count, lambda n: when(n > 0, sequence(lit(0), n - 1)))
    replicated_df = joined_df.select(
        "row", "identity", explode(copy_indices).alias("copy")
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("copy", "shuffle_key")
    ]
    return replicated_df.select(
        *input_cols, "copy", xxhash64("identity", "copy").alias("shuffle_key")
    ).orderBy("shuffle_key")


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Compute each source's Poisson CDF as a `cumulative` array that starts at the count `least`.

    Probabilities are built in log space from the ratios of consecutive terms, to avoid underflow at any rate.
    """
    rate, count = col("rate"), col("count")
    half_width = _TAIL_DEVIATIONS * (sqrt(rate) + 1)
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cdf_df = (
        rates.where(rate > 0)
        .select("source", "rate", explode(counts).alias("count"))
        .withColumn(
            "log_mass", F.sum(log(rate / greatest(count, lit(1)))).over(running_window)
        )
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "below",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
    )
    cumulative = sort_array(collect_list("below")).alias("cumulative")
    return cdf_df.groupBy("source").agg(F.min("count").alias("least"), cumulative)
