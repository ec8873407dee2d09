"""Shared training utilities for the Spark ML models."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from tillworks.session import compute_task_count

_EXAMPLES_PER_TASK = 2_000_000


def fit_deterministically(
    estimator: Estimator, examples: DataFrame, key: str
) -> Model | None:
    """Fit on `examples`, partitioned and sorted by unique `key` so seeded fits are reproducible. Return None if empty."""
    row_count = examples.count()
    if not row_count:
        return None
    partition_count = compute_task_count(
        examples.sparkSession, row_count, _EXAMPLES_PER_TASK
    )
    return estimator.fit(
        examples.repartition(partition_count, key).sortWithinPartitions(key)
    )
