"""Column expressions and DataFrame helpers shared by the corpus operators."""

import json
import string
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
    translate,
)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def extract_lowercase_words(text: Column, pattern: str) -> Column:
    """Lowercase only the ASCII letters in `text`, then extract all matches of `pattern`."""
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), lit(pattern), 0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it inside an array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_row_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` and nest the input columns in a `row` struct to avoid name collisions with an operator's own."""
    return docs.select(struct("*").alias("row"), *columns)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame of up to a few thousand static rows from one plan literal, avoiding a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
