"""Join a large, possibly skewed table to a lookup table with one row per key.

No broadcast hints are used. Spark broadcasts the lookup table when its measured size is below
the session's threshold. Otherwise, both sides are shuffled and adaptive query execution (AQE)
splits the skewed partitions.

Skew join optimization only applies if both sides come directly from the join's own shuffle and no
downstream step relies on the join's partitioning. Deduplicating a dimension by the join key just
before the join, or aggregating by it afterwards, would silently disable it. Null-safe key equality
gives the join a partitioning that no other operator shares, which keeps the optimization available.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.storage import materialize

JoinKeys = str | Sequence[str]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join the non-key columns of `lookup_df` to `df`. Null keys match only if `nulls_match` is set."""
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        lookup_df = lookup_df.where(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    key_aliases = {key: f"_keyed_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize a join input that is likely much smaller than its source table.

    Spark would otherwise estimate it at about the source's size and shuffle the other side before
    runtime statistics are available. Materializing gives the planner the actual size up front.
    """
    return materialize(df)


def semi_join(
    df: DataFrame, other: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `df` whose join key exists in `other`, which may contain duplicate keys."""
    return lookup(df, other.select(on).distinct(), on, "left_semi", nulls_match)


def anti_join(
    df: DataFrame, other: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `df` whose join key does not exist in `other`."""
    return lookup(df, other.select(on).distinct(), on, "left_anti", nulls_match)


def suffix_conflicting_columns(
    lookup_df: DataFrame, df: DataFrame, key: str, suffix: str
) -> DataFrame:
    """Append `suffix` to the non-key columns of `lookup_df` that also exist in `df`."""
    conflicting_cols = set(lookup_df.columns) & set(df.columns) - {key}
    return lookup_df.withColumnsRenamed(
        {name: name + suffix for name in conflicting_cols}
    )
